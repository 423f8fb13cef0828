-- Store the snapshots, then let each day's latest rerun replace that day and no other.
SELECT city, snapshot_date, listing_id, total_price, gross_area, 'first_run' AS source
FROM $snapshots ANTI JOIN rerun_rows USING (city, snapshot_date)
UNION ALL
SELECT city, snapshot_date, listing_id, total_price, gross_area, 'rerun'
FROM $sheet_import
QUALIFY rerun_at = max(rerun_at) OVER (PARTITION BY city, snapshot_date) AND reject_reason IS NULL
