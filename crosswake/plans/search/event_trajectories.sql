SELECT e.*, t.* EXCLUDE (time_bucket),
    seconds(t.reported_at) - seconds(e.collision_time) AS offset_s,
    if(t.reported_at <= e.collision_time, 'approach', 'departure') AS phase
FROM (SELECT *, unnest([mmsi1, mmsi2]) AS vessel FROM all_collision_events) e
JOIN clean_tracks t ON t.mmsi = e.vessel
WHERE abs(offset_s) <= 600
