SELECT mmsi1, mmsi2, name1, name2, n_points, num_minima, has_approach, has_departure, time_span_s,
    min_dist, max_dist, dist_stddev, max_closing_spd, n_cpa_valid, n_cog_differs, best_cpa_km
FROM scoped_pairs
