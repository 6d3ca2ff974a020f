WITH ticks AS (
    SELECT mmsi1, mmsi2, started_at, unnest(generate_series(seconds(started_at) - 60, seconds(ended_at) + 60)) AS tick
    FROM encounter_episodes
), measured AS (
    SELECT t.*, haversine_km(a.latitude, a.longitude, b.latitude, b.longitude) AS km
    FROM ticks t
    LEFT JOIN positions_by_second a ON a.mmsi = t.mmsi1 AND a.tick = t.tick
    LEFT JOIN positions_by_second b ON b.mmsi = t.mmsi2 AND b.tick = t.tick
)
SELECT mmsi1, mmsi2, started_at, count(km) AS n_seconds, min(km) AS true_dist_km,
    to_timestamp(first(tick ORDER BY km, tick) FILTER (km IS NOT NULL)) AS true_closest_at
FROM measured
GROUP BY ALL
