-- Store the snapshots, then load the newest run date and the day before without the rest.
SELECT
    city, snapshot_date, listing_id,
    if(snapshot_date = (SELECT max(snapshot_date) FROM runs), 'today', 'yesterday') AS side,
    * EXCLUDE (city, snapshot_date, listing_id)
FROM $snapshots
WHERE snapshot_date >= (SELECT max(snapshot_date) - 1 FROM runs)
