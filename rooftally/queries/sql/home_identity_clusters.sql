-- The home behind each listing, so that homes can be counted instead of IDs.
WITH RECURSIVE spans AS (SELECT first_seen, last_seen, unnest(last_row) FROM $listing_spans),
links AS (
    SELECT a.city, a.listing_id, b.listing_id AS other
    FROM spans AS a JOIN spans AS b ON $like_homes
    WHERE a.first_seen <= b.last_seen + 14 AND b.first_seen <= a.last_seen + 14
), reached (city, listing_id, origin) AS (
    SELECT city, listing_id, listing_id FROM spans
    UNION
    SELECT city, other, origin FROM reached JOIN links USING (city, listing_id)
)
SELECT
    reached.city, reached.listing_id, min(origin) AS home_id, count(*) AS home_listings,
    min(first_seen) AS home_first_seen, max(last_seen) AS home_last_seen
FROM reached JOIN spans ON (spans.city, spans.listing_id) = (reached.city, origin)
GROUP BY ALL
