-- Daily supply and price in cells of a hundredth of a degree, for heat maps.
SELECT
    city, snapshot_date, floor(lng * 100)::INTEGER AS cell_x, floor(lat * 100)::INTEGER AS cell_y,
    count(*) AS listing_count, count(DISTINCT address) AS address_count, $avg_unit_price AS avg_unit_price
FROM $located_listings SEMI JOIN runs USING (city, snapshot_date)
WHERE lng IS NOT NULL
GROUP BY ALL
