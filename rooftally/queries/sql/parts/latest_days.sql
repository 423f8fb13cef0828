-- Each city's newest finished day.
SELECT city, max(snapshot_date) AS snapshot_date FROM runs GROUP BY city
