-- Each listing of the stored snapshots against the day before.
WITH snapshot AS $snapshots, finished AS $finished_days
SELECT * FROM $day_changes
