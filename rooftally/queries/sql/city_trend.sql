-- The series behind each city's chart: listings, average price and deals over all history.
SELECT
    city, metric, snapshot_date,
    row_number() OVER (PARTITION BY city, metric ORDER BY snapshot_date)::INTEGER AS point_no,
    value::DECIMAL(22, 2) AS value
FROM (
    SELECT city, snapshot_date, 'total_count' AS metric, total_count AS value FROM $stats_history
    UNION ALL SELECT city, snapshot_date, 'avg_unit_price', avg_unit_price FROM $stats_history
    UNION ALL SELECT city, snapshot_date, 'deal_count', deal_count FROM $stats_history
)
