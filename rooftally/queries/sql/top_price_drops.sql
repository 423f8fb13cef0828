-- Each city's ten steepest cuts of each day, for a buyer's watch list.
SELECT
    city, snapshot_date,
    row_number() OVER (
        PARTITION BY city, snapshot_date ORDER BY change_pct DESC, change_amount DESC, listing_id
    )::INTEGER AS drop_rank,
    listing_id, district, community, total_price, old_total_price, change_amount, change_pct
FROM $price_drops
WHERE total_price > 0
QUALIFY drop_rank <= 10
