-- The coordinates in each stored geocoder reply, and which reply its address uses.
WITH replies AS (
    SELECT DISTINCT
        address, attempt, body,
        (SELECT $degrees_text FROM (SELECT regexp_extract(body, '(?s)<lng>(.*?)</lng>', 1) AS text)) AS x,
        (SELECT $degrees_text FROM (SELECT regexp_extract(body, '(?s)<lat>(.*?)</lat>', 1) AS text)) AS y
    FROM geocode_replies
)
SELECT
    address, attempt,
    CASE WHEN body IS NULL THEN 'no_body' WHEN x IS NULL OR y IS NULL THEN 'unreadable'
         WHEN x = 0 THEN 'zero' ELSE 'ok' END AS status,
    if(status = 'ok', x, NULL) AS lng, if(status = 'ok', y, NULL) AS lat,
    status = 'ok' AND row_number() OVER (PARTITION BY address, status ORDER BY attempt) = 1 AS chosen
FROM replies
