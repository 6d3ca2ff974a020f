SELECT mmsi1, mmsi2, time1, cog_diff, cog_differs, t_cpa_s, cpa_dist_km, cpa_valid FROM scoped_signals
