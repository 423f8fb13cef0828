-- The addresses to ask the geocoder for, each once instead of once per listing and day.
SELECT
    city_name || '市' || district || '区' || community AS address, count(DISTINCT (city, listing_id)) AS listing_count,
    min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM listings JOIN cities USING (city)
GROUP BY ALL
