-- Redo the stored reports of each rerun day and the day after, and return their new figures.
WITH snapshot AS (SELECT *, NULL AS unit_price, NULL AS district FROM $snapshot_replace),
finished AS (SELECT city, snapshot_date FROM runs UNION SELECT city, snapshot_date FROM rerun_rows),
restated AS (
    SELECT city, snapshot_date, 'rerun' AS reason FROM rerun_rows
    UNION
    SELECT *, 'day_after'
    FROM (SELECT city, snapshot_date + 1 FROM rerun_rows EXCEPT SELECT city, snapshot_date FROM rerun_rows)
)
SELECT * FROM restated JOIN $day_figures USING (city, snapshot_date)
