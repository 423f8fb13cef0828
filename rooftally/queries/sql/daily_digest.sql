-- Each day's figures as the text and the HTML body of the digest mail.
WITH figures AS (
    SELECT * REPLACE (
        if(drop_count = 0, '0', mean_drop_pct || '%') AS mean_drop_pct,
        if(rise_count = 0, '0', mean_rise_pct || '%') AS mean_rise_pct
    )
    FROM $daily_stats
), shown AS (
    SELECT city, snapshot_date, coalesce(COLUMNS(* EXCLUDE (city, snapshot_date))::VARCHAR, '暂无数据') FROM figures
)
SELECT
    city, snapshot_date,
    concat_ws(
        chr(10),
        '本期统计信息：',
        '线上总套数：' || total_count || '套，均价：' || avg_unit_price || '元/平米',
        '昨日成交数：' || deal_count || '套',
        '新上房源数：' || added_count || '套',
        '下架房源数：' || removed_count || '套',
        '降价房源数：' || drop_count || '套，均降：' || mean_drop_pct,
        '涨价房源数：' || rise_count || '套，均涨：' || mean_rise_pct,
        '',
        '网站统计信息：',
        '新增房源数：' || site_new_listings || '套',
        '新增客户数：' || site_new_customers || '人',
        '新增带看数：' || site_viewings || '次',
        ''
    ) AS digest_text,
    '<p>' || replace(digest_text, chr(10), '<br>') || '</p>' AS digest_html
FROM shown
