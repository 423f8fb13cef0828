-- The full rows of listings that were not there the day before.
SELECT *
FROM $snapshots
SEMI JOIN $compared_days USING (city, snapshot_date)
ANTI JOIN (SELECT city, snapshot_date + 1 AS snapshot_date, listing_id FROM listings)
    USING (city, snapshot_date, listing_id)
