WITH ticks AS (
    SELECT * FROM rerun(resampled_tracks, clean_tracks, pairable_tracks)
), sightings AS (
    SELECT a.mmsi, b.mmsi AS other, utc_day(a.tick_at) AS day,
        haversine_km(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_km,
        (n.longitude - a.longitude) * cos(radians(a.latitude)) AS ahead_east, n.latitude - a.latitude AS ahead_north,
        (b.longitude - a.longitude) * cos(radians(a.latitude)) AS east, b.latitude - a.latitude AS north
    FROM ticks a
    JOIN ticks n ON n.mmsi = a.mmsi AND n.tick_at = a.tick_at + INTERVAL 30 SECOND
    JOIN ticks b ON b.tick_at = a.tick_at AND b.mmsi <> a.mmsi
    WHERE (n.latitude, n.longitude) <> (a.latitude, a.longitude) AND dist_km > 0 AND dist_km <= 1.852
), passes AS (
    SELECT mmsi, other, day,
        (floor(degrees(atan2(east, north) - atan2(ahead_east, ahead_north)) / 30)::INT + 24) % 12 AS sector,
        min(dist_km) AS dist_km
    FROM sightings
    GROUP BY ALL
)
SELECT if(length_m > 0, length_m // 50 * 50, -1) AS length_class_m, sector, count(*) AS n_passes,
    count(DISTINCT mmsi) AS n_vessels, list_sort(list(dist_km))[(count(*) + 19) // 20] AS p05_km,
    list_sort(list(dist_km))[(count(*) + 1) // 2] AS p50_km
FROM passes
LEFT JOIN vessel_register_upsert USING (mmsi)
GROUP BY 1, 2
