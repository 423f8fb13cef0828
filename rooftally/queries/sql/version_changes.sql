-- The listing rows that each rerun inserted, deleted or updated in the day that it replaced.
WITH reruns AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY rerun_at, snapshot_date) AS made_in
    FROM (SELECT DISTINCT city, snapshot_date, rerun_at FROM rerun_rows)
), steps AS (
    SELECT city, snapshot_date, made_in::INTEGER AS version_no,
           lag(made_in, 1, 0) OVER (PARTITION BY city, snapshot_date ORDER BY made_in) AS replaced
    FROM reruns
), texts AS (
    SELECT DISTINCT * EXCLUDE (total_price, unit_price, gross_area, inner_area, total_floors, listed_date)
    FROM rerun_rows
), delivered AS (
    SELECT 0 AS made_in, * FROM $snapshots SEMI JOIN reruns USING (city, snapshot_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (rerun_at, reject_reason)
    FROM $sheet_import
    JOIN texts USING (city, snapshot_date, rerun_at, listing_id)
    JOIN reruns USING (city, snapshot_date, rerun_at)
    WHERE reject_reason IS NULL
), cells AS (
    SELECT *
    FROM (SELECT made_in, city, snapshot_date, listing_id,
                 COLUMNS(* EXCLUDE (made_in, city, snapshot_date, listing_id))::VARCHAR
          FROM delivered)
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (made_in, city, snapshot_date, listing_id))))
), compared AS (
    SELECT city, version_no, snapshot_date, listing_id, field,
           max(text) FILTER (made_in = replaced) AS was, max(text) FILTER (made_in = version_no) AS became
    FROM cells JOIN steps USING (city, snapshot_date) GROUP BY ALL
), changed AS (
    SELECT city, version_no, snapshot_date, listing_id,
           (max(became) FILTER (field = 'total_price'))::DECIMAL(12, 2) AS total_price,
           (max(was) FILTER (field = 'total_price'))::DECIMAL(12, 2) AS old_total_price,
           list(field ORDER BY field) FILTER (was IS DISTINCT FROM became) AS fields
    FROM compared GROUP BY ALL
)
SELECT
    city, version_no, snapshot_date, listing_id,
    CASE WHEN old_total_price IS NULL THEN 'inserted' WHEN total_price IS NULL THEN 'deleted' ELSE 'updated' END
        AS operation,
    total_price, old_total_price, if(operation = 'updated', fields, NULL) AS changed_fields
FROM changed WHERE len(fields) > 0
