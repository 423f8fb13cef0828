-- Today's and yesterday's prices of every listing that is present on both days.
SELECT * EXCLUDE (change_type) FROM $snapshot_diff WHERE change_type IN ('drop', 'rise', 'unchanged')
