WITH scenes AS MATERIALIZED (
    SELECT *, seconds(occurred_at) AS occurred_s FROM incident_reports WHERE on_earth(latitude, longitude)
), near AS (
    SELECT incident_id, own_mmsi, other_mmsi, mmsi, reported_at,
        haversine_km(i.latitude, i.longitude, f.latitude, f.longitude) AS km
    FROM scenes i
    JOIN fixes f ON s BETWEEN occurred_s - 600 AND occurred_s + 600
)
SELECT incident_id, mmsi, count(*) AS n_fixes, min(km) AS min_dist_km,
    first(reported_at ORDER BY km, reported_at) AS nearest_at
FROM near
WHERE km <= 1.852 AND (mmsi IN (own_mmsi, other_mmsi)) IS NOT TRUE
GROUP BY ALL
