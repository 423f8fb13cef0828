-- Supply, turnover and price of each district by week.
WITH supply AS (
    SELECT
        city, district, date_trunc('week', snapshot_date)::DATE AS week_start,
        count(DISTINCT listing_id) AS distinct_listings, count(*) AS listing_days, $avg_unit_price AS avg_unit_price
    FROM $snapshots GROUP BY ALL
), turnover AS (
    SELECT
        city, district, date_trunc('week', snapshot_date)::DATE AS week_start,
        count(*) FILTER (change_type = 'added') AS added_count,
        count(*) FILTER (change_type = 'removed') AS removed_count,
        count(*) FILTER (change_type = 'drop') AS drop_count,
        count(*) FILTER (change_type = 'rise') AS rise_count
    FROM $stored_changes GROUP BY ALL
), week_before AS (
    SELECT city, district, week_start + 7 AS week_start, avg_unit_price::DECIMAL(38, 2) AS earlier FROM supply
)
SELECT
    city, district, week_start, coalesce(COLUMNS('distinct_listings|listing_days|_count'), 0), avg_unit_price,
    (round_even((avg_unit_price - earlier) * 1000000 / nullif(earlier * 100, 0), 0) / 100)::DECIMAL(18, 2)
        AS price_change_pct
FROM (SELECT * FROM supply FULL JOIN turnover USING (city, district, week_start))
LEFT JOIN week_before USING (city, district, week_start)
