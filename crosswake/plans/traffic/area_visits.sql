WITH inside AS (
    SELECT area_id, mmsi, s, reported_at, fix_no
    FROM (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY s) AS fix_no FROM fixes) f
    JOIN search_areas a ON haversine_km(a.latitude, a.longitude, f.latitude, f.longitude) <= radius_km
), steps AS (
    SELECT *, fix_no - lag(fix_no) OVER vessel = 1 AND s - lag(s) OVER vessel <= 1800 AS goes_on
    FROM inside
    WINDOW vessel AS (PARTITION BY area_id, mmsi ORDER BY s)
), runs AS (
    SELECT *, max(if(goes_on, NULL, reported_at)) OVER (PARTITION BY area_id, mmsi ORDER BY s) AS entered_at
    FROM steps
)
SELECT area_id, mmsi, entered_at, max(reported_at) AS last_inside_at, count(*) AS n_fixes FROM runs GROUP BY ALL
