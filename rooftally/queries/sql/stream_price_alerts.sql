-- The days on which a listing reached a new low at least 5% under its earlier peak.
WITH extremes AS (
    SELECT *, min(total_price) OVER earlier AS previous_low, max(total_price) OVER earlier AS peak_price
    FROM (SELECT DISTINCT city, snapshot_date, listing_id, total_price FROM listings WHERE total_price > 0)
    WINDOW earlier AS (
        PARTITION BY city, listing_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    *,
    (round_even((peak_price - total_price)::DECIMAL(38, 2) * 1000000 / (peak_price * 100), 0) / 100)::DECIMAL(18, 2)
        AS off_peak_pct
FROM extremes
WHERE total_price < previous_low AND total_price <= peak_price * 0.95
