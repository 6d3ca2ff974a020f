-- Each clean track row with the start of its passage and the step from the vessel's previous row.
WITH steps AS (
    SELECT *, lag(reported_at) OVER vessel AS t0, lag(latitude) OVER vessel AS lat0, lag(longitude) OVER vessel AS lon0
    FROM clean_tracks
    WINDOW vessel AS (PARTITION BY mmsi ORDER BY reported_at)
)
SELECT *, seconds(reported_at) - seconds(t0) AS gap_s, haversine_km(lat0, lon0, latitude, longitude) AS step_km,
    max(if(gap_s <= 600, NULL, reported_at)) OVER (PARTITION BY mmsi ORDER BY reported_at) AS started_at
FROM steps
