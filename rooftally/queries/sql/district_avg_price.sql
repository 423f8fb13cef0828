-- The daily supply and area-weighted price of every catalogue district.
SELECT
    city, snapshot_date, position, district, count(listing_id) AS listing_count,
    if(listing_count = 0, 0, $avg_unit_price)::DECIMAL(18, 2) AS avg_unit_price
FROM (SELECT DISTINCT * FROM districts SEMI JOIN runs USING (city, snapshot_date))
LEFT JOIN $snapshots USING (city, snapshot_date, district)
GROUP BY city, snapshot_date, position, district
