-- Each day's move in the average price, as the effects of removals, repricing and additions.
WITH today AS $snapshots,
yesterday AS (SELECT * REPLACE (snapshot_date + 1 AS snapshot_date) FROM today),
old_rows AS (SELECT city, snapshot_date, $avg_unit_price AS old_avg FROM yesterday GROUP BY ALL),
old_kept AS (
    SELECT city, snapshot_date, $avg_unit_price AS old_kept_avg
    FROM yesterday SEMI JOIN today USING (city, snapshot_date, listing_id) GROUP BY ALL
), new_kept AS (
    SELECT city, snapshot_date, $avg_unit_price AS new_kept_avg
    FROM today SEMI JOIN yesterday USING (city, snapshot_date, listing_id) GROUP BY ALL
), new_rows AS (SELECT city, snapshot_date, $avg_unit_price AS new_avg FROM today GROUP BY ALL)
SELECT
    *,
    (old_kept_avg - old_avg)::DECIMAL(18, 2) AS removal_effect,
    (new_kept_avg - old_kept_avg)::DECIMAL(18, 2) AS repricing_effect,
    (new_avg - new_kept_avg)::DECIMAL(18, 2) AS addition_effect
FROM $compared_days
LEFT JOIN old_rows USING (city, snapshot_date)
LEFT JOIN old_kept USING (city, snapshot_date)
LEFT JOIN new_kept USING (city, snapshot_date)
LEFT JOIN new_rows USING (city, snapshot_date)
