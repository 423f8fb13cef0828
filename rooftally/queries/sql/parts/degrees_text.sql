-- `text` as degrees rounded half-even to 6 places, or null if it is not plain digits that fit.
SELECT try_cast(if(abs(number) % 0.000002 = 0.0000005, trunc(number, 6), round(number, 6)) AS DECIMAL(9, 6))
FROM (
    SELECT try_cast(regexp_extract($trimmed_text, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(38, 30)) AS number
)
