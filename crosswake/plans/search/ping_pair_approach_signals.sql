SELECT mmsi1, mmsi2, time1, dist_km, closing_speed, is_approach, is_departure, is_local_min FROM scoped_signals
