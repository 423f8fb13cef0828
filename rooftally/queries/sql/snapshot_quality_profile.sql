-- How complete and how varied each snapshot column is, day by day.
SELECT
    city, snapshot_date, field, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (contains(text, '暂无数据')) AS no_data_count,
    count(*) FILTER ($trimmed_text = '') AS blank_count, count(DISTINCT text) AS distinct_count
FROM $field_values
GROUP BY ALL
