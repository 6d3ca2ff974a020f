SELECT scope, mmsi1, mmsi2, p.name1, p.name2, time1 AS collision_time, lat1 AS lat, lon1 AS lon,
    dist_km AS distance_km, n_points AS confidence_hits, num_minima, time_span_s, collision_score
FROM scoped_pairs
JOIN scoped_ping_pairs p USING (scope, mmsi1, mmsi2)
WHERE len(failed_gates) = 0
QUALIFY row_number() OVER (PARTITION BY scope, mmsi1, mmsi2 ORDER BY dist_km, time1) = 1
