-- The located addresses of each city's newest snapshot.
SELECT city, address, lng, lat, count(*) AS listing_count, $avg_unit_price AS avg_unit_price
FROM $located_listings SEMI JOIN $latest_days USING (city, snapshot_date)
WHERE lng IS NOT NULL
GROUP BY ALL
