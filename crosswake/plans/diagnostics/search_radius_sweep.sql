SELECT radius_m, coalesce(sum(n_points), 0)::BIGINT AS n_ping_pairs, count(mmsi1) AS n_vessel_pairs,
    count(*) FILTER (len(failed_gates) = 0) AS n_qualified,
    first(mmsi1 ORDER BY collision_score DESC, mmsi1, mmsi2) FILTER (len(failed_gates) = 0) AS best_mmsi1,
    first(mmsi2 ORDER BY collision_score DESC, mmsi1, mmsi2) FILTER (len(failed_gates) = 0) AS best_mmsi2,
    max(collision_score) FILTER (len(failed_gates) = 0) AS best_score
FROM unnest([100, 150, 200, 300, 500]) AS radii(radius_m)
LEFT JOIN rerun(scoped_pairs, scoped_ping_pairs, ping_pairs_by_radius) ON scope = radius_m
GROUP BY radius_m
