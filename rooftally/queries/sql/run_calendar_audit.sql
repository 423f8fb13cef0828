-- Which days of each city finished, came out empty, stopped or were missed.
WITH dates AS (
    SELECT city, unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM (SELECT city, snapshot_date FROM listings UNION SELECT city, snapshot_date FROM runs)
    GROUP BY city
), counted AS (
    SELECT
        city, snapshot_date, count(DISTINCT listing_id) AS row_count, count(listing_id) - row_count AS repeated_rows
    FROM dates LEFT JOIN listings USING (city, snapshot_date)
    GROUP BY city, snapshot_date
)
SELECT
    city, snapshot_date,
    CASE WHEN (city, snapshot_date) IN $finished_days THEN if(row_count > 0, 'finished', 'empty')
         ELSE if(row_count > 0, 'stopped', 'missed') END AS status,
    row_count, repeated_rows, (city, snapshot_date) IN $compared_days AS comparable
FROM counted
