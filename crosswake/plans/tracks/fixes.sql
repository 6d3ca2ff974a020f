-- One position per vessel and whole second.
SELECT DISTINCT ON (mmsi, s) mmsi, seconds(p.reported_at) AS s, to_timestamp(s) AS reported_at, latitude, longitude
FROM position_reports p
WHERE mmsi IS NOT NULL AND p.reported_at IS NOT NULL AND on_earth(latitude, longitude)
ORDER BY latitude, longitude
