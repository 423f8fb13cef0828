-- `text` as an integer, or null if it is not plain digits.
try_cast(regexp_extract($trimmed_text, '^[+-]?[0-9]+$') AS BIGINT)
