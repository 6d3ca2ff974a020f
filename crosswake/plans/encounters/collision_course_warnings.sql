WITH moving AS (
    SELECT *,
        (sog2 * sin(radians(cog2)) - sog1 * sin(radians(cog1))) * 1.852 / 3600 AS vx,
        (sog2 * cos(radians(cog2)) - sog1 * cos(radians(cog1))) * 1.852 / 3600 AS vy
    FROM contemporaries
    WHERE mmsi1 < mmsi2 AND cog1 <= 359.9 AND cog2 <= 359.9
)
SELECT mmsi1, mmsi2, time_bucket, dist_km,
    -(px * vx + py * vy) / (vx * vx + vy * vy) AS t_cpa_s,
    sqrt((px + vx * t_cpa_s) ** 2 + (py + vy * t_cpa_s) ** 2) AS cpa_dist_km
FROM moving
WHERE vx * vx + vy * vy > 1e-10 AND t_cpa_s BETWEEN 0 AND 600 AND cpa_dist_km <= 0.15
