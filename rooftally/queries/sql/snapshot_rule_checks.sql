-- The rows whose values are impossible or contradict each other.
SELECT city, snapshot_date, listing_id, unnest(list_filter([
    if(total_price <= 0, 'price_not_positive', NULL),
    if(gross_area <= 0, 'area_not_positive', NULL),
    if(inner_area > gross_area, 'inner_above_gross', NULL),
    if(total_price > 0 AND gross_area > 0
        AND unit_price::DECIMAL(24, 2) * gross_area NOT BETWEEN total_price * 9900 AND total_price * 10100,
        'unit_price_mismatch', NULL),
    if(listed_date > snapshot_date, 'listed_in_future', NULL),
    if((city, snapshot_date, district) NOT IN (SELECT city, snapshot_date, district FROM districts),
        'district_not_in_catalogue', NULL)
], lambda finding: finding IS NOT NULL)) AS rule
FROM $snapshots
