-- Type and store the all-text rows of reruns, setting aside those without a price or area.
SELECT *, CASE WHEN total_price IS NULL THEN 'bad_price' WHEN gross_area IS NULL THEN 'bad_area' END AS reject_reason
FROM (
    SELECT DISTINCT
        city, snapshot_date, rerun_at, listing_id,
        (SELECT try_cast($hundredths_text AS DECIMAL(12, 2)) FROM (SELECT total_price AS text)) AS total_price,
        (SELECT try_cast($hundredths_text AS DECIMAL(12, 2)) FROM (SELECT unit_price AS text)) AS unit_price,
        (SELECT try_cast($hundredths_text AS DECIMAL(10, 2)) FROM (SELECT gross_area AS text)) AS gross_area,
        (SELECT try_cast($hundredths_text AS DECIMAL(10, 2)) FROM (SELECT inner_area AS text)) AS inner_area,
        (SELECT try_cast($integer_text AS INTEGER) FROM (SELECT total_floors AS text)) AS total_floors,
        (SELECT try_cast(regexp_extract($trimmed_text, '^\d{4}-\d\d-\d\d$') AS DATE)
         FROM (SELECT listed_date AS text) WHERE NOT contains(text, '0000-')) AS listed_date
    FROM rerun_rows
)
