-- The share of each district's new listings that is still on sale after a number of days.
WITH lives AS (
    SELECT
        city, first_row.district, first_seen, last_seen,
        (SELECT min(snapshot_date) FROM runs WHERE runs.city = span.city AND snapshot_date > last_seen) AS ended_on
    FROM $listing_spans AS span
    WHERE (city, first_seen) IN $compared_days
), durations AS (
    SELECT
        city, district, (coalesce(ended_on, last_seen) - first_seen)::INTEGER AS duration_days,
        sum(count(*)) OVER (PARTITION BY city, district ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count(ended_on) AS ended, count(*) - ended AS censored
    FROM lives
    GROUP BY city, district, duration_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY city, district ORDER BY duration_days) AS survival
FROM durations
