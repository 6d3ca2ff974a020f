WITH steps AS (
    SELECT mmsi, latitude, longitude, seconds(reported_at) AS s, lead(seconds(reported_at)) OVER vessel AS next_s,
        lead(latitude) OVER vessel AS next_lat, lead(longitude) OVER vessel AS next_lon
    FROM pairable_tracks
    WINDOW vessel AS (PARTITION BY mmsi ORDER BY reported_at)
), spread AS (
    SELECT *, unnest(range(s, if(
        next_s - s <= 1800 AND haversine_km(latitude, longitude, next_lat, next_lon) / (next_s - s) <= 0.020578,
        next_s, s + 1
    ))) AS tick
    FROM steps
), known AS (
    SELECT mmsi, tick,
        if(tick = s, latitude, latitude + (next_lat - latitude) * ((tick - s) / (next_s - s))) AS lat,
        if(tick = s, longitude, longitude + (next_lon - longitude) * ((tick - s) / (next_s - s))) AS lon
    FROM spread
), near AS (
    SELECT a.mmsi AS mmsi1, b.mmsi AS mmsi2, a.tick, a.lat, a.lon, haversine_km(a.lat, a.lon, b.lat, b.lon) AS dist_km,
        a.tick - lag(a.tick) OVER (PARTITION BY a.mmsi, b.mmsi ORDER BY a.tick) <= 600 AS goes_on
    FROM known a
    JOIN known b ON a.tick = b.tick AND a.mmsi < b.mmsi
    WHERE dist_km <= 0.2
), runs AS (
    SELECT *, max(if(goes_on, NULL, tick)) OVER (PARTITION BY mmsi1, mmsi2 ORDER BY tick) AS first_s FROM near
), meetings AS (
    SELECT mmsi1, mmsi2, first_s, max(tick) AS last_s, min(struct_pack(dist_km, tick, lat, lon)) AS closest
    FROM runs
    GROUP BY ALL
)
SELECT mmsi1, mmsi2, to_timestamp(first_s) AS started_at, to_timestamp(last_s) AS ended_at,
    closest.dist_km AS min_dist_km, to_timestamp(closest.tick) AS closest_at, closest.lat AS lat, closest.lon AS lon
FROM meetings m
WHERE NOT EXISTS (
    SELECT * FROM close_ping_pairs_across_cells p
    WHERE p.mmsi1 = m.mmsi1 AND p.mmsi2 = m.mmsi2 AND seconds(time1) BETWEEN first_s - 600 AND last_s + 600
)
