-- The finished days whose previous calendar day finished too.
SELECT city, snapshot_date FROM runs
INTERSECT
SELECT city, snapshot_date + 1 FROM runs
