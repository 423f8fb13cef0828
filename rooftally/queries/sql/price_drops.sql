-- The full rows of listings that got cheaper, with old prices, amount and percentage.
SELECT * FROM $repriced_listings WHERE total_price < old_total_price
