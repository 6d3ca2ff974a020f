WITH steps AS (
    SELECT *, lag(reported_at) OVER vessel AS t0, lag(latitude) OVER vessel AS lat0, lag(longitude) OVER vessel AS lon0
    FROM scoped_reports
    WINDOW vessel AS (PARTITION BY scope, mmsi ORDER BY reported_at, latitude, longitude, sog, cog, vessel_name)
)
SELECT scope, mmsi, floor(seconds(reported_at) / 30)::BIGINT AS time_bucket,
    reported_at, latitude, longitude, sog, cog, vessel_name
FROM steps
WHERE t0 IS NULL OR (
    seconds(reported_at) > seconds(t0)
    AND haversine_km(lat0, lon0, latitude, longitude) / (seconds(reported_at) - seconds(t0)) <= 0.020578
)
QUALIFY row_number() OVER (PARTITION BY scope, mmsi, time_bucket ORDER BY reported_at) = 1
