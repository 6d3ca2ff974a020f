WITH inside AS (
    SELECT area_id, mmsi, sog, (floor(seconds(reported_at) / 900) - unnest([0, 1, 2, 3])) * 900 AS start_s
    FROM moving_on_time r
    JOIN search_areas a ON haversine_km(a.latitude, a.longitude, r.latitude, r.longitude) <= radius_km
)
SELECT area_id, to_timestamp(start_s) AS window_start, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels,
    avg(sog) AS mean_sog
FROM inside
GROUP BY ALL
