-- The dense neighbourhoods of communities with homes on sale, across district borders.
WITH RECURSIVE places AS $current_places,
near AS (
    SELECT city, a.address, b.address AS other, $arc_metres AS distance_m
    FROM places AS a JOIN places AS b USING (city)
    WHERE distance_m <= 500
), cores AS (SELECT city, address FROM near GROUP BY ALL HAVING count(*) >= 4),
near_cores AS (SELECT * FROM near WHERE (city, other) IN (SELECT * FROM cores)),
reached (city, address, origin) AS (
    SELECT city, address, address FROM cores
    UNION
    SELECT city, other, origin FROM reached JOIN near_cores USING (city, address)
), members AS (
    SELECT DISTINCT ON (city, address)
        city, address, if((city, address) IN (SELECT * FROM cores), 'core', 'border') AS role, cluster_name
    FROM near_cores
    JOIN (SELECT city, address AS other, min(origin) AS cluster_name FROM reached GROUP BY ALL) USING (city, other)
    ORDER BY distance_m, other
)
SELECT city, address, coalesce(role, 'noise') AS role, cluster_name, cluster_size
FROM places
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY city, cluster_name) AS cluster_size FROM members) USING (city, address)
