WITH steps AS (
    SELECT *, lag(s) OVER vessel AS s0, lag(latitude) OVER vessel AS lat0, lag(longitude) OVER vessel AS lon0
    FROM fixes
    WINDOW vessel AS (PARTITION BY mmsi ORDER BY s)
)
SELECT mmsi, reported_at, latitude, longitude, s - s0 AS elapsed_s,
    haversine_km(lat0, lon0, latitude, longitude) AS leg_km,
    leg_km / elapsed_s * 3600 / 1.852 AS implied_knots,
    (leg_km / elapsed_s > 0.020578) IS TRUE AS is_jump
FROM steps
