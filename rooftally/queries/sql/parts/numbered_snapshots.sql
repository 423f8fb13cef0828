-- The snapshot rows with their day's place among the finished days of its city.
SELECT *
FROM $snapshots
JOIN (
    SELECT
        *, row_number() OVER by_date AS day_no, lead(snapshot_date) OVER by_date AS next_run,
        count(*) OVER (PARTITION BY city) AS last_day_no
    FROM $finished_days
    WINDOW by_date AS (PARTITION BY city ORDER BY snapshot_date)
) USING (city, snapshot_date)
