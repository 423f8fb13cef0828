-- Export each city's newest snapshot and changes as CSV, and read the fragile columns back.
SELECT
    city, snapshot_date, sheet, listing_id, subarea, community, floor_band,
    total_price, inner_area, listed_date, mortgage, change_pct
FROM (
    SELECT *, 'total' AS sheet FROM $snapshots
    UNION ALL BY NAME SELECT *, 'added' AS sheet FROM $added_listings
    UNION ALL BY NAME SELECT *, 'removed' AS sheet FROM $removed_listings
    UNION ALL BY NAME SELECT *, 'drops' AS sheet FROM $price_drops
    UNION ALL BY NAME SELECT *, 'rises' AS sheet FROM $price_rises
)
SEMI JOIN $latest_days USING (city, snapshot_date)
