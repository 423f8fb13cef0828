-- The changes since each city's previous finished day, so that a missed run loses none.
WITH was AS (
    SELECT pair.city, pair.snapshot_date, listing_id, total_price AS old_total_price
    FROM $run_pairs AS pair
    JOIN $snapshots AS home ON (home.city, home.snapshot_date) = (pair.city, pair.previous_date)
)
SELECT
    city, snapshot_date, listing_id, previous_date, (snapshot_date - previous_date)::INTEGER AS gap_days,
    CASE WHEN old_total_price IS NULL THEN 'added' WHEN total_price IS NULL THEN 'removed'
         WHEN total_price < old_total_price THEN 'drop' ELSE 'rise' END AS change_type,
    total_price, old_total_price
FROM (SELECT * FROM $snapshots FULL JOIN was USING (city, snapshot_date, listing_id))
JOIN $run_pairs USING (city, snapshot_date)
WHERE previous_date IS NOT NULL AND total_price IS DISTINCT FROM old_total_price
