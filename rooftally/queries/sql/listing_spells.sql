-- Each listing's stays on the market, bridging the one-day holes that failed pages leave.
WITH gaps AS (
    SELECT *, day_no - lag(day_no, 1, -9) OVER (PARTITION BY city, listing_id ORDER BY day_no) - 1 AS days_absent
    FROM $numbered_snapshots
), numbered AS (
    SELECT *, count(*) FILTER (days_absent >= 2) OVER (PARTITION BY city, listing_id ORDER BY day_no) AS spell_no
    FROM gaps
)
SELECT
    city, listing_id, spell_no::INTEGER AS spell_no, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
    arg_min(total_price, day_no) AS start_price, arg_max(total_price, day_no) AS end_price,
    count(*) AS days_seen, count(*) FILTER (days_absent = 1) AS days_bridged, min(last_day_no - day_no) < 2 AS is_open
FROM numbered
GROUP BY ALL
