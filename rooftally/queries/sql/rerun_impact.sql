-- The rows in which the first-run reports differ from those after each day's latest rerun.
WITH texts AS (
    SELECT DISTINCT * EXCLUDE (total_price, unit_price, gross_area, inner_area, total_floors, listed_date)
    FROM rerun_rows
), corrected AS (
    SELECT * FROM $snapshots ANTI JOIN rerun_rows USING (city, snapshot_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (rerun_at, reject_reason)
    FROM $sheet_import JOIN texts USING (city, snapshot_date, rerun_at, listing_id)
    QUALIFY rerun_at = max(rerun_at) OVER (PARTITION BY city, snapshot_date) AND reject_reason IS NULL
), stored AS (
    WITH snapshot AS $snapshots, finished AS $finished_days
    SELECT * FROM $report_rows
), due AS (
    WITH snapshot AS (SELECT * FROM corrected),
    finished AS (SELECT city, snapshot_date FROM runs UNION SELECT city, snapshot_date FROM rerun_rows)
    SELECT * FROM $report_rows
), paired AS (
    SELECT city, snapshot_date, table_name, listing_id,
           max(content) FILTER (NOT is_due) AS was, max(content) FILTER (is_due) AS becomes
    FROM (SELECT *, false AS is_due FROM stored UNION ALL SELECT *, true FROM due) GROUP BY ALL
)
SELECT
    city, snapshot_date, table_name, listing_id,
    CASE WHEN was IS NULL THEN 'missing' WHEN becomes IS NULL THEN 'extra' ELSE 'different' END AS fault
FROM paired WHERE was IS DISTINCT FROM becomes
