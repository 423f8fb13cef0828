-- Keep asking prices as dated versions: load the history, then merge in the newest date.
WITH sightings AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY city, listing_id, total_price ORDER BY day_no) AS stretch
    FROM $numbered_snapshots
), versions AS (
    SELECT city, listing_id, total_price, min(snapshot_date) AS valid_from, arg_max_null(next_run, day_no) AS valid_to
    FROM sightings GROUP BY city, listing_id, total_price, stretch
)
SELECT
    city, listing_id, row_number() OVER (PARTITION BY city, listing_id ORDER BY valid_from)::INTEGER AS version_no,
    total_price, valid_from, valid_to,
    CASE WHEN is_present THEN 'repriced' WHEN valid_to IS NOT NULL THEN 'removed' END AS end_reason
FROM versions
LEFT JOIN (SELECT city, listing_id, snapshot_date AS valid_to, true AS is_present FROM sightings)
    USING (city, listing_id, valid_to)
