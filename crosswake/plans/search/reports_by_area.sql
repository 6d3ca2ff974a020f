WITH located AS MATERIALIZED (SELECT * FROM judged_reports WHERE is_under_way AND on_earth(latitude, longitude))
SELECT a.area_id AS scope, r.*
FROM located r
JOIN search_areas a ON haversine_km(a.latitude, a.longitude, r.latitude, r.longitude) <= a.radius_km
