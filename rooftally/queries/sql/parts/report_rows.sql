-- Every row of the five report tables of the days in `finished`, as text, from the relation `snapshot`.
SELECT
    change.city, change.snapshot_date,
    if(change_type IN ('drop', 'rise'), change_type || 's', change_type) AS table_name, change.listing_id,
    (home, if(change_amount > 0, (old_total_price, old_unit_price), NULL))::VARCHAR AS content
FROM $day_changes AS change
JOIN snapshot AS home
    ON home.city = change.city AND home.listing_id = change.listing_id
    AND home.snapshot_date = change.snapshot_date - (change_type = 'removed')::INTEGER
WHERE change_type != 'unchanged'
UNION ALL
SELECT city, snapshot_date, 'stats', NULL, figures::VARCHAR FROM $day_figures AS figures
