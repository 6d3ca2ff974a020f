-- Every two track rows within a time bucket and half a kilometre of each other, found without a grid.
WITH pings AS (
    SELECT * FROM scoped_tracks WHERE NOT regexp_matches(lower(vessel_name), 'pilot|svitzer|loods|lootsman|\btug\b')
)
SELECT a.scope, a.mmsi AS mmsi1, b.mmsi AS mmsi2, a.reported_at AS time1, b.reported_at AS time2,
    a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2,
    a.sog AS sog1, b.sog AS sog2, a.cog AS cog1, b.cog AS cog2, a.vessel_name AS name1, b.vessel_name AS name2,
    haversine_km(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_km,
    cell(a.latitude) = cell(b.latitude) AND cell(a.longitude) = cell(b.longitude) AS same_cell
FROM (SELECT *, time_bucket + unnest([-1, 0, 1]) AS other_bucket FROM pings) a
JOIN pings b ON a.scope = b.scope AND a.other_bucket = b.time_bucket AND a.mmsi < b.mmsi
WHERE dist_km <= 0.5
