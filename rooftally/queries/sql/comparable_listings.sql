-- Every current listing's price against that of similar homes in its community.
WITH homes AS (SELECT * FROM $current_listings WHERE total_price > 0 AND gross_area > 0)
SELECT
    home.city, home.listing_id, count(peer.listing_id) AS comp_count,
    sum(peer.total_price) * 10000 / sum(peer.gross_area) AS comp_unit_price,
    home.total_price * 10000 / home.gross_area / comp_unit_price AS price_ratio
FROM homes AS home
LEFT JOIN homes AS peer
    ON (peer.city, peer.district, peer.community, peer.layout) = (home.city, home.district, home.community, home.layout)
    AND peer.listing_id != home.listing_id
    AND peer.gross_area BETWEEN home.gross_area * 0.9 AND home.gross_area * 1.1
GROUP BY home.city, home.listing_id, home.total_price, home.gross_area
