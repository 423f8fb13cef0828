-- The haversine distance between the points `a` and `b`, in whole metres.
round(2 * 6371000 * asin(sqrt(least(1, greatest(0,
    pow(sin(radians(a.lat::DOUBLE - b.lat::DOUBLE) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng::DOUBLE - b.lng::DOUBLE) / 2), 2)
)))))::INTEGER
