SELECT row_number() OVER (ORDER BY collision_score DESC, mmsi1, mmsi2)::INT AS place,
    mmsi1, mmsi2, collision_score, min_dist, best_cpa_km, v_depth_km, cog_diff_frac, cpa_valid_frac
FROM scoped_pairs
WHERE len(failed_gates) = 0
QUALIFY place <= 20
