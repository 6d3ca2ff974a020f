SELECT * EXCLUDE (scope, same_cell)
FROM scoped_matches
WHERE dist_km <= 0.2
QUALIFY row_number() OVER (PARTITION BY mmsi1, mmsi2, time1 ORDER BY dist_km, time2) = 1
