-- Running counts and average prices per district while snapshot rows arrive.
SELECT city, snapshot_date, district, count(*) AS listing_count, $avg_unit_price AS avg_unit_price
FROM (SELECT DISTINCT * FROM listings)
GROUP BY ALL
