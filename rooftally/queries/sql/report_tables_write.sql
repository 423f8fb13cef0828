-- Backfill the four change tables and the statistics of all days, and total what is stored.
WITH stored AS (
    SELECT city, snapshot_date, 'added' AS table_name, total_price, NULL AS change_amount FROM $added_listings
    UNION ALL SELECT city, snapshot_date, 'removed', total_price, NULL FROM $removed_listings
    UNION ALL SELECT city, snapshot_date, 'drops', total_price, change_amount FROM $price_drops
    UNION ALL SELECT city, snapshot_date, 'rises', total_price, change_amount FROM $price_rises
)
SELECT
    city, snapshot_date, table_name, count(total_price) AS row_count,
    coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS price_sum,
    if(table_name IN ('drops', 'rises'), coalesce(sum(change_amount), 0), NULL)::DECIMAL(22, 2) AS change_sum
FROM (SELECT *, unnest(['added', 'removed', 'drops', 'rises']) AS table_name FROM $finished_days)
LEFT JOIN stored USING (city, snapshot_date, table_name)
GROUP BY city, snapshot_date, table_name
UNION ALL
SELECT city, snapshot_date, 'stats', 1, NULL, NULL FROM $finished_days
