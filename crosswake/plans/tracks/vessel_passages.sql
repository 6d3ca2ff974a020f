WITH summed AS (
    SELECT mmsi, started_at, max(reported_at) AS ended_at, count(*) AS n_points,
        sum(if(gap_s <= 600, step_km, 0)) AS sailed_km, avg(sog) AS mean_sog,
        max(gap_s) FILTER (gap_s > 600) AS silence_before_s,
        arg_min(latitude, reported_at) AS lat1, arg_min(longitude, reported_at) AS lon1,
        arg_max(latitude, reported_at) AS lat2, arg_max(longitude, reported_at) AS lon2
    FROM passage_rows
    GROUP BY ALL
)
SELECT mmsi, started_at, ended_at, n_points, sailed_km, haversine_km(lat1, lon1, lat2, lon2) AS direct_km,
    mean_sog, silence_before_s
FROM summed
