-- Each day's figures, with its change tables written when its finished marker arrives.
WITH snapshot AS $snapshots, finished AS $finished_days
SELECT * FROM $day_figures
