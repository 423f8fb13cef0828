-- Write each city's sheet of daily figures with a price column per district, and read it.
WITH prices AS $district_avg_price, names AS (
    SELECT DISTINCT ON (city, district) city, district, snapshot_date AS last_listed, position AS place
    FROM prices ORDER BY snapshot_date DESC, position
), cells AS (
    SELECT
        city, snapshot_date,
        list(district ORDER BY last_listed DESC, place) AS district_names,
        list(avg_unit_price ORDER BY last_listed DESC, place) AS district_prices
    FROM $finished_days
    JOIN names USING (city)
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (position) FROM prices) USING (city, snapshot_date, district)
    GROUP BY city, snapshot_date
)
SELECT * REPLACE (coalesce(district_names, []) AS district_names, coalesce(district_prices, []) AS district_prices)
FROM $daily_stats LEFT JOIN cells USING (city, snapshot_date)
