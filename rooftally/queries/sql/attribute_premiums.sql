-- What layout, facing, floor, finish, lift and use add to the price within a community.
WITH homes AS (
    SELECT *, gross_area * (sum(total_price) OVER place / sum(gross_area) OVER place) AS expected
    FROM $current_listings
    WHERE total_price > 0 AND gross_area > 0
    WINDOW place AS (PARTITION BY city, district, community)
)
SELECT
    city, attribute, coalesce(nullif($trimmed_text, ''), '暂无数据') AS value, count(*) AS listing_count,
    $avg_unit_price AS avg_unit_price, sum(total_price) / sum(expected) AS price_ratio
FROM homes
UNPIVOT INCLUDE NULLS (text FOR attribute IN (layout, orientation, floor_band, decoration, elevator, property_use))
GROUP BY ALL
