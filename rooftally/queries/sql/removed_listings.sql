-- The last full rows of listings that have gone, dated the day on which they are missing.
SELECT *
FROM (SELECT * REPLACE (snapshot_date + 1 AS snapshot_date) FROM $snapshots)
SEMI JOIN $compared_days USING (city, snapshot_date)
ANTI JOIN listings USING (city, snapshot_date, listing_id)
