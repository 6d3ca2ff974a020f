WITH in_port AS (
    SELECT DISTINCT ON (mmsi, s) mmsi, s, reported_at, port_id
    FROM rerun(fixes, position_reports, resting_reports) f
    JOIN ports p ON haversine_km(p.latitude, p.longitude, f.latitude, f.longitude) <= radius_km
    ORDER BY haversine_km(p.latitude, p.longitude, f.latitude, f.longitude), port_id
), steps AS (
    SELECT *, lag(port_id) OVER vessel = port_id AND s - lag(s) OVER vessel <= 1800 AS goes_on
    FROM in_port
    WINDOW vessel AS (PARTITION BY mmsi ORDER BY s)
), runs AS (
    SELECT *, max(if(goes_on, NULL, reported_at)) OVER (PARTITION BY mmsi ORDER BY s) AS arrived_at FROM steps
)
SELECT mmsi, arrived_at, max(reported_at) AS departed_at, port_id, count(*) AS n_fixes
FROM runs
GROUP BY ALL
HAVING max(s) - min(s) >= 600
