-- How each seller has moved the asking price, to find those who keep cutting.
WITH moves AS (
    SELECT *, total_price - lag(total_price) OVER (PARTITION BY city, listing_id ORDER BY snapshot_date) AS move
    FROM $snapshots
), phases AS (
    SELECT *, count(*) FILTER (move > 0) OVER (PARTITION BY city, listing_id ORDER BY snapshot_date) AS phase
    FROM moves
), streaks AS (
    SELECT *, count(*) FILTER (move < 0) OVER (PARTITION BY city, listing_id, phase) AS streak FROM phases
)
SELECT
    city, listing_id,
    arg_min(total_price, snapshot_date) AS first_price, arg_max(total_price, snapshot_date) AS last_price,
    min(total_price) AS min_price, max(total_price) AS max_price,
    count(*) FILTER (move < 0) AS drop_count, count(*) FILTER (move > 0) AS rise_count,
    max(streak) AS longest_drop_streak,
    (min(snapshot_date) FILTER (move < 0) - min(snapshot_date))::INTEGER AS days_to_first_drop,
    (round_even((last_price - first_price)::DECIMAL(38, 2) * 1000000 / nullif(first_price * 100, 0), 0) / 100)
        ::DECIMAL(18, 2) AS net_change_pct
FROM streaks
GROUP BY city, listing_id
