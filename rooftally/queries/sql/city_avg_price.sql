-- Each city's daily supply and area-weighted price, without the cost of comparing days.
SELECT city, snapshot_date, total_count, avg_unit_price FROM $daily_stats
