-- Each listing of the relation `snapshot` against the day before, on the days in `finished`.
SELECT
    city, snapshot_date, listing_id,
    CASE WHEN was.listing_id IS NULL THEN 'added'
         WHEN now.listing_id IS NULL THEN 'removed'
         WHEN now.total_price < was.total_price THEN 'drop'
         WHEN now.total_price > was.total_price THEN 'rise'
         ELSE 'unchanged' END AS change_type,
    now.total_price, was.total_price AS old_total_price,
    now.unit_price, was.unit_price AS old_unit_price,
    abs(now.total_price - was.total_price)::DECIMAL(13, 2) AS change_amount,
    (round_even(change_amount::DECIMAL(38, 2) * 1000000 / nullif(was.total_price * 100, 0), 0) / 100)
        ::DECIMAL(18, 2) AS change_pct,
    coalesce(now.district, was.district) AS district
FROM snapshot AS now
FULL JOIN (SELECT * REPLACE (snapshot_date + 1 AS snapshot_date) FROM snapshot) AS was
    USING (city, snapshot_date, listing_id)
WHERE (city, snapshot_date) IN (
    SELECT city, snapshot_date FROM finished INTERSECT SELECT city, snapshot_date + 1 FROM finished
)
