-- Each finished day with its city's latest earlier one.
SELECT *, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS previous_date
FROM $finished_days
