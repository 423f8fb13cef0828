-- Each city's newest figures. Only its last two snapshots are read.
SELECT * EXCLUDE (source) FROM $stats_history
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city)
