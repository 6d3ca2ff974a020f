SELECT mmsi1, mmsi2, scope AS started_at, max(time1) OVER episode AS ended_at, count(*) OVER episode AS n_points,
    dist_km AS min_dist_km, time1 AS closest_at, lat1 AS lat, lon1 AS lon
FROM episode_ping_pairs
WINDOW episode AS (PARTITION BY mmsi1, mmsi2, scope)
QUALIFY row_number() OVER (episode ORDER BY dist_km, time1) = 1
