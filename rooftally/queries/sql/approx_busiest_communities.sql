-- The communities that hold at least 1% of their city's supply.
SELECT city, district, community, count(*) AS estimated_rows, sum(count(*)) OVER (PARTITION BY city)::BIGINT AS city_rows
FROM $snapshots
GROUP BY city, district, community
QUALIFY estimated_rows * 100 >= city_rows
