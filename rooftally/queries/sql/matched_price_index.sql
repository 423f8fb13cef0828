-- A chained daily price index per city that arrivals and departures do not move.
WITH priced AS (SELECT city, snapshot_date, listing_id, total_price FROM $snapshots WHERE total_price > 0),
links AS (
    SELECT
        pair.city, pair.snapshot_date, count(was.listing_id) AS pair_count,
        coalesce(geomean(now.total_price / was.total_price), 1) AS link_ratio
    FROM $run_pairs AS pair
    LEFT JOIN priced AS now USING (city, snapshot_date)
    LEFT JOIN priced AS was
        ON was.city = pair.city AND was.snapshot_date = previous_date AND was.listing_id = now.listing_id
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY city ORDER BY snapshot_date) AS price_index FROM links
