-- Whether the listing rows `a` and `b` can be the same home.
(a.city, a.district, a.community, a.layout, a.floor_band, a.total_floors)
    IS NOT DISTINCT FROM (b.city, b.district, b.community, b.layout, b.floor_band, b.total_floors)
AND abs(a.gross_area - b.gross_area) <= 0.5
