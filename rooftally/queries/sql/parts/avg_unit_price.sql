-- Summed prices over summed areas. Both sides are made whole numbers, so a tie divides exactly.
(round_even(sum(total_price) * 100000000 / nullif(sum(gross_area) * 100, 0), 0) / 100)::DECIMAL(18, 2)
