-- Comparing the stored, bucketed snapshots gives what comparing the input rows does.
SELECT * FROM $snapshot_diff
