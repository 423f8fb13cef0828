-- `text` as a number rounded half-even to 2 places, or null if it is not plain digits.
SELECT CASE WHEN abs(number) % 0.02 = 0.005 THEN trunc(number, 2) ELSE round(number, 2) END
FROM (
    SELECT try_cast(regexp_extract($trimmed_text, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(38, 20)) AS number
)
