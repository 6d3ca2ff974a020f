SELECT mmsi1, mmsi2, unnest([mmsi1, mmsi2]) AS mmsi, collision_time FROM all_collision_events
