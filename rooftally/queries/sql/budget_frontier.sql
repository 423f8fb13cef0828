-- The largest home that each budget buys, per day and district.
WITH homes AS (SELECT * FROM $snapshots WHERE total_price > 0 AND gross_area > 0),
unbeaten AS (
    SELECT * FROM homes AS home
    WHERE NOT EXISTS (
        SELECT 1 FROM homes AS rival
        WHERE (rival.city, rival.snapshot_date, rival.district) = (home.city, home.snapshot_date, home.district)
            AND rival.total_price <= home.total_price AND rival.gross_area >= home.gross_area
            AND (rival.total_price < home.total_price OR rival.gross_area > home.gross_area)
    )
)
SELECT
    city, snapshot_date, listing_id, district, total_price, gross_area,
    min(total_price) OVER (
        PARTITION BY city, snapshot_date, district ORDER BY total_price
        RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS next_price,
    NOT EXISTS (
        SELECT 1 FROM unbeaten AS rival
        WHERE (rival.city, rival.snapshot_date) = (home.city, home.snapshot_date)
            AND rival.total_price <= home.total_price AND rival.gross_area >= home.gross_area
            AND (rival.total_price < home.total_price OR rival.gross_area > home.gross_area)
    ) AS city_best
FROM unbeaten AS home
