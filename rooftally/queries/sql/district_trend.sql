-- The price series, over all history, of the districts in each city's current catalogue.
WITH entries AS (
    SELECT * EXCLUDE (listing_count) FROM $district_avg_price
    UNION ALL
    SELECT city, snapshot_date, position, district, try_cast($hundredths_text AS DECIMAL(18, 2))
    FROM (
        SELECT
            city, snapshot_date, generate_subscripts(district_prices, 1) AS position,
            unnest(district_prices).district AS district, unnest(district_prices).avg_unit_price AS text
        FROM stats_sheets ANTI JOIN runs USING (city, snapshot_date)
    )
), firsts AS (
    SELECT DISTINCT ON (city, district, snapshot_date) * FROM entries ORDER BY position
)
SELECT
    city, district, snapshot_date,
    row_number() OVER (PARTITION BY city, district ORDER BY snapshot_date)::INTEGER AS point_no, avg_unit_price
FROM firsts
SEMI JOIN (SELECT * FROM districts JOIN $latest_days USING (city, snapshot_date)) USING (city, district)
