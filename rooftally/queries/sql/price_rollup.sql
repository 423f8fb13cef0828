-- Daily supply and prices, with exact medians, of cities, districts, sub-areas, communities.
SELECT
    city, snapshot_date,
    CASE grouping(district, subarea, community)
        WHEN 0 THEN 'community' WHEN 1 THEN 'subarea' WHEN 3 THEN 'district' ELSE 'city' END AS level,
    district, subarea, community, count(*) AS listing_count, $avg_unit_price AS avg_unit_price,
    min(total_price) AS min_price, median(total_price::DECIMAL(13, 3)) AS median_price, max(total_price) AS max_price
FROM $snapshots
GROUP BY city, snapshot_date, ROLLUP (district, subarea, community)
