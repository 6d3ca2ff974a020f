WITH meetings AS (
    SELECT cell(lat) AS lat_cell, cell(lon) AS lon_cell, count(*) AS n_episodes,
        count(*) FILTER (min_dist_km <= 0.15) AS n_within_150m, min(min_dist_km) AS min_dist_km
    FROM encounter_episodes
    GROUP BY ALL
), traffic AS (
    SELECT cell(latitude) AS lat_cell, cell(longitude) AS lon_cell,
        count(*) AS n_pings, count(DISTINCT mmsi) AS n_vessels
    FROM clean_tracks
    GROUP BY ALL
)
SELECT *, 1000 * n_episodes / n_pings AS episodes_per_1000_pings
FROM meetings
JOIN traffic USING (lat_cell, lon_cell)
