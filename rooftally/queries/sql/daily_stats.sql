-- The twelve market figures of each city on each finished day.
WITH snapshot AS $snapshots, finished AS $finished_days, deals AS (
    SELECT city, snapshot_date, sum(deals) AS deals
    FROM (SELECT DISTINCT * FROM districts)
    JOIN (SELECT DISTINCT * FROM district_deals) USING (city, snapshot_date, slug)
    GROUP BY ALL
)
SELECT
    city, snapshot_date, total_count, avg_unit_price, coalesce(deals, 0)::BIGINT AS deal_count,
    added_count, removed_count, drop_count, mean_drop_pct, rise_count, mean_rise_pct,
    site_new_listings, site_new_customers, site_viewings
FROM $day_figures
LEFT JOIN deals USING (city, snapshot_date)
LEFT JOIN (SELECT DISTINCT * FROM market_counters) USING (city, snapshot_date)
