SELECT mmsi1 AS mmsi, time_bucket,
    row_number() OVER (PARTITION BY mmsi1, time_bucket ORDER BY dist_km, mmsi2)::INT AS place,
    mmsi2 AS other_mmsi, dist_km
FROM contemporaries
QUALIFY place <= 3
