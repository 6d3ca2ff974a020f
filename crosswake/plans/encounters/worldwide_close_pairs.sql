WITH pings AS MATERIALIZED (
    SELECT DISTINCT ON (mmsi, bucket) mmsi, floor(seconds(reported_at) / 30) AS bucket, reported_at, latitude, longitude
    FROM position_reports
    WHERE mmsi IS NOT NULL AND reported_at IS NOT NULL AND on_earth(latitude, longitude) AND sog BETWEEN 1 AND 40
    ORDER BY reported_at, latitude, longitude
), matches AS (
    SELECT a.mmsi AS mmsi1, b.mmsi AS mmsi2, a.reported_at,
        haversine_km(a.latitude, a.longitude, b.latitude, b.longitude) AS km
    FROM (SELECT *, bucket + unnest([-1, 0, 1]) AS other_bucket FROM pings) a
    JOIN pings b ON a.other_bucket = b.bucket AND a.mmsi < b.mmsi
)
SELECT mmsi1, mmsi2, utc_day(reported_at) AS report_day, count(*) AS n_matches, min(km) AS min_dist_km,
    min(reported_at) AS first_at, max(reported_at) AS last_at
FROM matches
WHERE km <= 0.2
GROUP BY ALL
