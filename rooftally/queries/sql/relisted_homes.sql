-- New listings that are a recently removed home back under another ID.
WITH spans AS $listing_spans
SELECT DISTINCT ON (a.city, a.listing_id)
    a.city, a.listing_id, b.listing_id AS old_listing_id, a.snapshot_date AS first_seen,
    (a.snapshot_date - b.snapshot_date)::INTEGER AS gap_days, a.total_price, b.total_price AS old_total_price
FROM (SELECT unnest(first_row) FROM spans) AS a
JOIN (SELECT unnest(last_row) FROM spans) AS b ON $like_homes
WHERE gap_days BETWEEN 1 AND 30
ORDER BY gap_days, abs(a.gross_area - b.gross_area), b.listing_id
