-- The snapshots with zero prices and slipped digits mended, and one-day holes filled.
WITH rated AS (
    SELECT
        *,
        CASE WHEN total_price > 0 AND gross_area > 0 THEN
            (round_even(total_price::DECIMAL(38, 2) * 100000000 / (gross_area * 100), 0) / 100)::DECIMAL(19, 3)
        END AS rate
    FROM $snapshots
), judged AS (
    SELECT
        *, median(rate) OVER (PARTITION BY city, snapshot_date, district) AS middle,
        total_price <= 0 OR coalesce(rate > 5 * middle OR 5 * rate < middle, false) AS suspect
    FROM rated
), mended AS (
    SELECT
        home.city, home.snapshot_date, home.listing_id, home.district,
        coalesce(donor.total_price, home.total_price) AS total_price,
        if(donor.city IS NULL, home.unit_price, donor.unit_price) AS unit_price, home.gross_area,
        CASE WHEN donor.city IS NOT NULL THEN 'price' WHEN home.suspect THEN 'unresolved' END AS repair,
        coalesce(donor.snapshot_date, home.snapshot_date) AS price_date
    FROM judged AS home
    LEFT JOIN (SELECT *, true AS needed FROM judged WHERE NOT suspect) AS donor
        ON donor.city = home.city AND donor.listing_id = home.listing_id AND donor.needed = home.suspect
    QUALIFY row_number() OVER (
        PARTITION BY home.city, home.snapshot_date, home.listing_id
        ORDER BY donor.snapshot_date > home.snapshot_date, abs(donor.snapshot_date - home.snapshot_date)
    ) = 1
), calendar AS (
    SELECT *, lead(snapshot_date) OVER by_date AS hole, lead(snapshot_date, 2) OVER by_date AS back
    FROM $finished_days WINDOW by_date AS (PARTITION BY city ORDER BY snapshot_date)
)
SELECT * FROM mended
UNION ALL
SELECT mended.* REPLACE (hole AS snapshot_date, 'filled' AS repair)
FROM mended JOIN calendar USING (city, snapshot_date)
WHERE back IS NOT NULL
    AND (city, hole, listing_id) NOT IN (SELECT (city, snapshot_date, listing_id) FROM listings)
    AND (city, back, listing_id) IN (SELECT (city, snapshot_date, listing_id) FROM listings)
