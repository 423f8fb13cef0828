-- Every listing as added, removed, cheaper, dearer or unchanged, with both days' prices.
SELECT * EXCLUDE (change_amount, change_pct, district) FROM $stored_changes
