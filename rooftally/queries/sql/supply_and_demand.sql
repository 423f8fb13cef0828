-- Each district's stock of listings against its recent deals, as days of supply.
SELECT
    stock.city, stock.snapshot_date, stock.position, stock.district, stock.listing_count,
    count(deals) AS deal_days, coalesce(sum(deals), 0)::BIGINT AS deals_7d,
    (round_even(stock.listing_count * deal_days * 100 / nullif(deals_7d, 0), 0) / 100)::DECIMAL(18, 2)
        AS days_of_supply
FROM (SELECT * FROM $district_avg_price NATURAL JOIN (SELECT DISTINCT * FROM districts)) AS stock
LEFT JOIN (SELECT DISTINCT * FROM district_deals) AS sold
    ON (sold.city, sold.slug) = (stock.city, stock.slug)
    AND sold.snapshot_date BETWEEN stock.snapshot_date - 6 AND stock.snapshot_date
GROUP BY stock.city, stock.snapshot_date, stock.position, stock.district, stock.listing_count
