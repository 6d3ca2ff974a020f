WITH RECURSIVE hot AS (
    SELECT lat_cell, lon_cell, n_episodes FROM encounter_hotspots QUALIFY n_episodes >= avg(n_episodes) OVER ()
), reached AS (
    SELECT *, lat_cell AS y, lon_cell AS x, n_episodes AS n FROM hot
    UNION
    SELECT r.lat_cell, r.lon_cell, r.n_episodes, h.lat_cell, h.lon_cell, h.n_episodes
    FROM reached r
    JOIN hot h ON abs(h.lat_cell - y) <= 1 AND abs(h.lon_cell - x) <= 1
)
SELECT lat_cell, lon_cell, n_episodes, min(y) AS zone_lat_cell, first(x ORDER BY y, x) AS zone_lon_cell,
    count(*) AS zone_cells, sum(n)::BIGINT AS zone_episodes
FROM reached
GROUP BY ALL
