SELECT * EXCLUDE (same_cell)
FROM scoped_matches
WHERE same_cell AND dist_km <= 0.2
QUALIFY row_number() OVER (PARTITION BY scope, mmsi1, mmsi2, time1 ORDER BY dist_km, time2) = 1
