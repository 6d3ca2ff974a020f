SELECT mmsi, to_timestamp(tick) AS tick_at, latitude, longitude, sog, interpolated
FROM positions_by_second
WHERE tick % 30 = 0
