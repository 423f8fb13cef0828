-- Every field of every snapshot row, as text.
SELECT *
FROM (SELECT city, snapshot_date, listing_id, COLUMNS(* EXCLUDE (city, snapshot_date, listing_id, url))::VARCHAR
      FROM $snapshots)
UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (city, snapshot_date, listing_id))))
