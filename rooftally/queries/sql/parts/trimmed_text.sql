-- `text` without Unicode white space at either end.
regexp_replace(text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
