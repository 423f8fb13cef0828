-- The rows of each city's newest finished day.
SELECT * FROM $snapshots SEMI JOIN $latest_days USING (city, snapshot_date)
