-- How many listings are gone a week after a cut, against uncut ones of the same district and day.
WITH watched AS (
    SELECT *, (city, snapshot_date + 7, listing_id) NOT IN (SELECT (city, snapshot_date, listing_id) FROM listings) AS gone
    FROM $stored_changes
    WHERE total_price > 0 AND old_total_price > 0 AND (city, snapshot_date + 7) IN (SELECT (city, snapshot_date) FROM runs)
), peers AS (
    SELECT city, snapshot_date, district, avg(gone::INTEGER) AS gone_share
    FROM watched WHERE change_type = 'unchanged' GROUP BY ALL
)
SELECT
    city, CASE WHEN change_pct < 2 THEN 'small' WHEN change_pct < 5 THEN 'medium' ELSE 'large' END AS cut_band,
    count(*) AS cut_count, count(*) FILTER (gone) AS gone_count, sum(gone_share) AS expected_gone,
    gone_count / nullif(expected_gone, 0) AS lift
FROM watched JOIN peers USING (city, snapshot_date, district)
WHERE change_type = 'drop'
GROUP BY city, cut_band
