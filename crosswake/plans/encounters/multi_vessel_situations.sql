WITH RECURSIVE sides AS (
    SELECT *, unnest([mmsi1, mmsi2]) AS mmsi
    FROM (SELECT *, row_number() OVER (ORDER BY started_at, mmsi1, mmsi2) AS id FROM encounter_episodes)
), links AS (
    SELECT a.id, b.id AS other
    FROM sides a
    JOIN sides b USING (mmsi)
    WHERE epoch_us(a.started_at) - epoch_us(b.ended_at) <= 120e6
        AND epoch_us(b.started_at) - epoch_us(a.ended_at) <= 120e6
), reached AS (
    SELECT id, other FROM links
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT min(started_at) AS started_at, arg_min(mmsi1, id) AS mmsi1, arg_min(mmsi2, id) AS mmsi2,
    max(ended_at) AS ended_at, count(DISTINCT id) AS n_episodes, count(DISTINCT mmsi) AS n_vessels,
    min(min_dist_km) AS min_dist_km
FROM sides
JOIN (SELECT id, min(other) AS situation FROM reached GROUP BY id) USING (id)
GROUP BY situation
HAVING n_vessels >= 3
