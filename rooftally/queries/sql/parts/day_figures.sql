-- The eight figures of the days in `finished`, from the relation `snapshot`.
WITH supply AS (
    SELECT city, snapshot_date, count(*) AS total_count, $avg_unit_price AS avg_unit_price
    FROM snapshot GROUP BY ALL
), moves AS (
    SELECT
        city, snapshot_date,
        count(*) FILTER (change_type = 'added') AS added_count,
        count(*) FILTER (change_type = 'removed') AS removed_count,
        count(*) FILTER (change_type = 'drop') AS drop_count,
        coalesce(round_even(sum(change_pct * 100) FILTER (change_type = 'drop')
            / count(change_pct) FILTER (change_type = 'drop'), 0) / 100, 0)::DECIMAL(18, 2) AS mean_drop_pct,
        count(*) FILTER (change_type = 'rise') AS rise_count,
        coalesce(round_even(sum(change_pct * 100) FILTER (change_type = 'rise')
            / count(change_pct) FILTER (change_type = 'rise'), 0) / 100, 0)::DECIMAL(18, 2) AS mean_rise_pct
    FROM (SELECT city, snapshot_date + 1 AS snapshot_date FROM finished)
    LEFT JOIN $day_changes USING (city, snapshot_date)
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(total_count, 0) AS total_count)
FROM finished
LEFT JOIN supply USING (city, snapshot_date)
LEFT JOIN moves USING (city, snapshot_date)
