-- For each community with homes on sale, the five nearest within 2 km and their prices.
WITH places AS $current_places
SELECT
    city, a.address,
    row_number() OVER (PARTITION BY city, a.address ORDER BY $arc_metres, b.address)::INTEGER AS neighbour_rank,
    b.address AS neighbour_address, $arc_metres AS distance_m,
    b.listing_count AS neighbour_listings, b.avg_unit_price AS neighbour_unit_price
FROM places AS a JOIN places AS b USING (city)
WHERE a.address != b.address AND distance_m <= 2000
QUALIFY neighbour_rank <= 5
