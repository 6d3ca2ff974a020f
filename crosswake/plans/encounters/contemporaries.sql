-- Every two clean reports of one time bucket within two nautical miles, in both orders, found without a grid.
SELECT a.mmsi AS mmsi1, b.mmsi AS mmsi2, time_bucket, a.sog AS sog1, b.sog AS sog2, a.cog AS cog1, b.cog AS cog2,
    haversine_km(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_km,
    6371 * radians(b.longitude - a.longitude) * cos(radians((a.latitude + b.latitude) / 2)) AS px,
    6371 * radians(b.latitude - a.latitude) AS py
FROM clean_tracks a
JOIN clean_tracks b USING (time_bucket)
WHERE a.mmsi <> b.mmsi AND dist_km <= 3.704
