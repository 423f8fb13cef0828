-- Upsert the computed days into the stored history that starts from the old sheets.
SELECT *, 'computed' AS source FROM $daily_stats
UNION ALL BY NAME
SELECT DISTINCT
    * EXCLUDE (district_prices) REPLACE (
        (SELECT try_cast($hundredths_text AS DECIMAL(18, 2)) FROM (SELECT avg_unit_price AS text)) AS avg_unit_price,
        (SELECT try_cast($hundredths_text AS DECIMAL(18, 2)) FROM (SELECT rtrim(mean_drop_pct, '%') AS text))
            AS mean_drop_pct,
        (SELECT try_cast($hundredths_text AS DECIMAL(18, 2)) FROM (SELECT rtrim(mean_rise_pct, '%') AS text))
            AS mean_rise_pct,
        (SELECT $integer_text FROM (SELECT site_new_listings AS text)) AS site_new_listings,
        (SELECT $integer_text FROM (SELECT site_new_customers AS text)) AS site_new_customers,
        (SELECT $integer_text FROM (SELECT site_viewings AS text)) AS site_viewings
    ),
    'sheet' AS source
FROM stats_sheets ANTI JOIN runs USING (city, snapshot_date)
