-- Listings at over twice or under half their community's median, such as slipped digits.
WITH priced AS (
    SELECT
        *,
        (round_even(total_price::DECIMAL(38, 2) * 100000000 / (gross_area * 100), 0) / 100)::DECIMAL(18, 2)
            AS price_per_m2
    FROM $snapshots WHERE total_price > 0 AND gross_area > 0
)
SELECT
    city, snapshot_date, listing_id, price_per_m2,
    median(price_per_m2::DECIMAL(19, 3)) OVER peers AS median_per_m2, count(*) OVER peers AS peer_count,
    CASE WHEN price_per_m2 > 2 * median_per_m2 THEN 'high' WHEN 2 * price_per_m2 < median_per_m2 THEN 'low' END
        AS direction
FROM priced
WINDOW peers AS (PARTITION BY city, snapshot_date, district, community)
QUALIFY peer_count >= 5 AND direction IS NOT NULL
