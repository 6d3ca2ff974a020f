SELECT mmsi1, mmsi2, v_depth_km, cpa_valid_frac, cog_diff_frac, burst_compactness, collision_spike, collision_score
FROM scoped_pairs
