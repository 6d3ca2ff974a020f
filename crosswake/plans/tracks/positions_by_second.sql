-- Every whole second at which a vessel's position is known.
WITH steps AS (
    SELECT *, seconds(reported_at) AS s, lead(seconds(reported_at)) OVER vessel AS next_s,
        lead(struct_pack(latitude, longitude, sog)) OVER vessel AS later
    FROM clean_tracks
    WINDOW vessel AS (PARTITION BY mmsi ORDER BY reported_at)
), spread AS (
    SELECT *, unnest(range(s, if(next_s - s <= 180, next_s, s + 1))) AS tick FROM steps
)
SELECT mmsi, tick,
    if(tick = s, latitude, latitude + (later.latitude - latitude) * (tick - s) / (next_s - s)) AS latitude,
    if(tick = s, longitude, longitude + (later.longitude - longitude) * (tick - s) / (next_s - s)) AS longitude,
    if(tick = s, sog, sog + (later.sog - sog) * (tick - s) / (next_s - s)) AS sog,
    tick > s AS interpolated
FROM spread
