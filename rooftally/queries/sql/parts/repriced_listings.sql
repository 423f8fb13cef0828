-- The full rows of listings whose price differs from the day before.
SELECT
    city, snapshot_date, listing_id, url, now.district, subarea, community, layout,
    now.total_price, old_total_price, change_amount, change_pct, now.unit_price, old_unit_price,
    now.* EXCLUDE (
        city, snapshot_date, listing_id, url, district, subarea, community, layout, total_price, unit_price
    )
FROM $snapshots AS now
JOIN $stored_changes USING (city, snapshot_date, listing_id)
WHERE change_type IN ('drop', 'rise')
