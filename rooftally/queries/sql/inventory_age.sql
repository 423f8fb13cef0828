-- How long each district's listings have been on sale, and what fresh and stale ones ask.
WITH bands AS (
    SELECT
        city, snapshot_date, district,
        CASE WHEN age > 180 THEN '181+' WHEN age > 90 THEN '91-180' WHEN age > 30 THEN '31-90'
             WHEN age > 7 THEN '8-30' WHEN age >= 0 THEN '0-7' ELSE 'unknown' END AS age_band,
        count(*) AS listing_count, $avg_unit_price AS avg_unit_price
    FROM (SELECT *, snapshot_date - listed_date AS age FROM $snapshots)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (avg_unit_price, district_rows),
    (round_even(listing_count * 10000 / district_rows, 0) / 100)::DECIMAL(18, 2) AS share_pct,
    avg_unit_price
FROM (SELECT *, sum(listing_count) OVER (PARTITION BY city, snapshot_date, district) AS district_rows FROM bands)
