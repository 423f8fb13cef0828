-- Flag days whose supply or price strays from the two weeks before: a fault or a shift.
WITH series AS (SELECT * FROM $city_trend WHERE metric != 'deal_count')
SELECT
    day.city, day.metric, day.snapshot_date, day.value,
    count(earlier.value)::INTEGER AS window_days,
    if(window_days >= 5, median(earlier.value::DECIMAL(23, 3)), NULL) AS baseline,
    coalesce(abs(day.value - baseline) * 100 > abs(baseline) * if(day.metric = 'total_count', 20, 5), false)
        AS is_anomaly
FROM series AS day
LEFT JOIN series AS earlier
    ON (earlier.city, earlier.metric) = (day.city, day.metric)
    AND earlier.snapshot_date BETWEEN day.snapshot_date - 14 AND day.snapshot_date - 1
GROUP BY day.city, day.metric, day.snapshot_date, day.value
