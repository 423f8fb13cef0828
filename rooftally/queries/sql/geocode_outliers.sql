-- Doubtful coordinates: far from their district, or shared by several communities.
WITH a AS (SELECT DISTINCT city, district, community, lng, lat FROM $located_listings WHERE lng IS NOT NULL),
b AS (
    SELECT city, district, median(lng::DECIMAL(10, 7)) AS lng, median(lat::DECIMAL(10, 7)) AS lat FROM a GROUP BY ALL
)
SELECT
    a.*, $arc_metres AS distance_m, distance_m > 50000 AS is_far,
    count(*) OVER (PARTITION BY city, a.lng, a.lat) - 1 AS shared_with
FROM a JOIN b USING (city, district)
