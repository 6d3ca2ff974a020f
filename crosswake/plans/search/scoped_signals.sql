-- Each close pair of reports with its predicted closest approach and its place in the pair's history.
WITH relative_motion AS (
    SELECT *,
        if(cog1 <= 359.9, cog1, 0) AS course1,
        if(cog2 <= 359.9, cog2, 0) AS course2,
        6371 * radians(lon2 - lon1) * cos(radians((lat1 + lat2) / 2)) AS px,
        6371 * radians(lat2 - lat1) AS py,
        (sog2 * sin(radians(course2)) - sog1 * sin(radians(course1))) * 1.852 / 3600 AS vx,
        (sog2 * cos(radians(course2)) - sog1 * cos(radians(course1))) * 1.852 / 3600 AS vy,
        lag(dist_km) OVER pair AS km_before,
        lead(dist_km) OVER pair AS km_after,
        lag(time1) OVER pair AS time_before
    FROM scoped_ping_pairs
    WINDOW pair AS (PARTITION BY scope, mmsi1, mmsi2 ORDER BY time1)
)
SELECT *,
    turn(course1, course2) AS cog_diff,
    cog1 <= 359.9 AND cog2 <= 359.9 AND cog_diff > 10 AS cog_differs,
    CASE WHEN vx * vx + vy * vy > 1e-10 THEN -(px * vx + py * vy) / (vx * vx + vy * vy) END AS t_cpa_s,
    CASE WHEN t_cpa_s BETWEEN 0 AND 600 THEN sqrt((px + vx * t_cpa_s) ** 2 + (py + vy * t_cpa_s) ** 2)
        ELSE dist_km END AS cpa_dist_km,
    (t_cpa_s BETWEEN 0 AND 600 AND cpa_dist_km <= 0.15) IS TRUE AS cpa_valid,
    coalesce((km_before - dist_km) / (seconds(time1) - seconds(time_before)), 0) AS closing_speed,
    (dist_km < km_before) IS TRUE AS is_approach,
    (dist_km < km_after) IS TRUE AS is_departure,
    is_approach AND is_departure AS is_local_min
FROM relative_motion
