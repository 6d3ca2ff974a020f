WITH pings AS (
    SELECT *, floor(seconds(reported_at) / 60) AS minute_no FROM moving_on_time WHERE type_of_mobile = 'Class A'
), matches AS (
    SELECT a.mmsi AS mmsi1, b.mmsi AS mmsi2, a.minute_no, a.reported_at,
        haversine_km(a.latitude, a.longitude, b.latitude, b.longitude) AS km
    FROM (SELECT *, minute_no + unnest([-1, 0, 1]) AS other_minute FROM pings) a
    JOIN pings b ON a.other_minute = b.minute_no AND a.mmsi < b.mmsi
    WHERE abs(epoch_us(a.reported_at) - epoch_us(b.reported_at)) <= 30e6
)
SELECT mmsi1, mmsi2, to_timestamp(minute_no * 60) AS minute_start, min(reported_at) AS first_at, min(km) AS min_dist_km
FROM matches
WHERE km <= 0.2
GROUP BY ALL
