WITH measured AS (
    SELECT DISTINCT ON (mmsi, s) mmsi, seconds(reported_at) AS s, latitude, longitude, sog
    FROM position_reports
    WHERE mmsi IS NOT NULL AND reported_at IS NOT NULL AND on_earth(latitude, longitude) AND sog BETWEEN 0 AND 40
    ORDER BY latitude, longitude, sog
), steps AS (
    SELECT *, lag(sog) OVER vessel < 1 AND s - lag(s) OVER vessel <= 600 AS goes_on
    FROM measured
    WINDOW vessel AS (PARTITION BY mmsi ORDER BY s)
), runs AS (
    SELECT *, max(if(goes_on, NULL, s)) OVER (PARTITION BY mmsi ORDER BY s) AS first_s FROM steps WHERE sog < 1
), rests AS (
    SELECT mmsi, first_s, max(s) AS last_s, quantile_disc(latitude, 0.5) AS lat, quantile_disc(longitude, 0.5) AS lon
    FROM runs
    GROUP BY ALL
    HAVING last_s - first_s >= 600 AND haversine_km(55.225, 14.245, lat, lon) <= 92.6
), passers AS (
    SELECT r.mmsi, first_s, t.mmsi AS other_mmsi, seconds(t.reported_at) AS s, t.sog,
        haversine_km(lat, lon, t.latitude, t.longitude) AS dist_km
    FROM rests r
    JOIN pairable_tracks t ON seconds(t.reported_at) BETWEEN first_s AND last_s AND t.mmsi <> r.mmsi
    WHERE dist_km <= 1.852
), traffic AS (
    SELECT mmsi, first_s, count(DISTINCT other_mmsi) AS n_all,
        count(DISTINCT other_mmsi) FILTER (dist_km <= 0.2) AS n_close,
        min(struct_pack(dist_km, s, other_mmsi, sog)) AS closest
    FROM passers
    GROUP BY ALL
)
SELECT mmsi, to_timestamp(first_s) AS started_at, to_timestamp(last_s) AS ended_at, lat, lon,
    coalesce(n_all, 0) AS n_vessels, coalesce(n_close, 0) AS n_close_vessels, closest.other_mmsi AS other_mmsi,
    to_timestamp(closest.s) AS closest_at, closest.sog AS other_sog, closest.dist_km AS min_dist_km
FROM rests
LEFT JOIN traffic USING (mmsi, first_s)
