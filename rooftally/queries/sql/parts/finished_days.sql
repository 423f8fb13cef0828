-- The days whose run finished.
SELECT DISTINCT city, snapshot_date FROM runs
