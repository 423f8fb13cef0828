-- Keep one current row per listing: load the history, then merge in the newest date.
SELECT
    city, listing_id, first_seen, last_seen, days_seen, first_row.total_price AS first_price,
    last_row.district, last_row.community, last_row.total_price, last_row.gross_area,
    last_seen = snapshot_date AS is_active
FROM $listing_spans JOIN $latest_days USING (city)
