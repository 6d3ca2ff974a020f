SELECT mmsi1, mmsi2, mmsi, reported_at, phase,
    CASE WHEN phase = 'approach' AND reported_at = min(reported_at) OVER part THEN 'start'
        WHEN phase = 'departure' AND reported_at = max(reported_at) OVER part THEN 'end' END AS marker,
    6378137 * radians(longitude) AS x_m,
    6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y_m
FROM event_trajectories
WINDOW part AS (PARTITION BY mmsi1, mmsi2, mmsi, phase)
