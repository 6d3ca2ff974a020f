SELECT mmsi, reported_at, latitude, longitude, sog, cog, vessel_name, offset_s, phase
FROM event_trajectories
SEMI JOIN best_collision_event USING (mmsi1, mmsi2)
ORDER BY mmsi, reported_at
