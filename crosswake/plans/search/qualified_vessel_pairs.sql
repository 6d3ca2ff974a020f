SELECT mmsi1, mmsi2, name1, name2, n_points, time_span_s, min_dist, collision_score
FROM scoped_pairs
WHERE len(failed_gates) = 0
