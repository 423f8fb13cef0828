-- The rows of finished days, without copies.
SELECT DISTINCT * FROM listings SEMI JOIN runs USING (city, snapshot_date)
