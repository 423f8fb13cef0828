-- Each listing with its first and last snapshot rows.
SELECT
    city, listing_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS days_seen,
    arg_min(home, snapshot_date) AS first_row, arg_max(home, snapshot_date) AS last_row
FROM $snapshots AS home
GROUP BY city, listing_id
