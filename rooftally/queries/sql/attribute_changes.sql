-- Edits to areas, layouts, dates and other fields, which a price comparison does not see.
WITH cells AS (SELECT * FROM $field_values WHERE field NOT IN ('total_price', 'unit_price'))
SELECT now.city, now.snapshot_date, now.listing_id, now.field, was.text AS old_value, now.text AS new_value
FROM cells AS now
JOIN cells AS was
    ON (was.city, was.snapshot_date + 1, was.listing_id, was.field)
    = (now.city, now.snapshot_date, now.listing_id, now.field)
WHERE was.text IS DISTINCT FROM now.text
