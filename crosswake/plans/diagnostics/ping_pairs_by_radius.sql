SELECT radius_m AS scope, m.* EXCLUDE (scope, same_cell)
FROM scoped_matches m
JOIN unnest([100, 150, 200, 300, 500]) AS radii(radius_m) ON same_cell AND dist_km <= radius_m / 1000
QUALIFY row_number() OVER (PARTITION BY radius_m, mmsi1, mmsi2, time1 ORDER BY dist_km, time2) = 1
