SELECT DISTINCT ON (mmsi) mmsi, reported_at, latitude, longitude, sog, cog,
    min(reported_at) OVER vessel AS first_seen_at, count(*) OVER vessel AS n_reports
FROM position_reports
WHERE mmsi IS NOT NULL AND reported_at IS NOT NULL AND on_earth(latitude, longitude)
WINDOW vessel AS (PARTITION BY mmsi)
ORDER BY reported_at DESC, latitude, longitude, sog NULLS LAST, cog NULLS LAST
