-- Each listing's coordinates after three loads: earlier days with first replies, later replies, the newest date.
SELECT
    city, snapshot_date, listing_id, address, lng, lat,
    CASE WHEN lng IS NULL THEN NULL WHEN is_newest THEN 3 WHEN attempt <= 1 THEN 1 ELSE 2 END AS located_in,
    CASE WHEN is_newest THEN 3 WHEN bool_or(attempt > 1) OVER (PARTITION BY city, snapshot_date) THEN 2 ELSE 1 END
        AS day_written_in
FROM (
    SELECT *, city_name || '市' || district || '区' || community AS address,
           snapshot_date = (SELECT max(snapshot_date) FROM runs) AS is_newest
    FROM $snapshots LEFT JOIN cities USING (city)
)
LEFT JOIN (SELECT address, attempt, lng, lat FROM $geocode_responses WHERE chosen) USING (address)
