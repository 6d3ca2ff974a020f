SELECT incident_id, mmsi, reported_at, latitude, longitude, s - seconds(occurred_at) AS offset_s,
    if(offset_s <= 0, 'approach', 'departure') AS phase
FROM (SELECT DISTINCT incident_id, occurred_at, unnest([own_mmsi, other_mmsi]) AS mmsi FROM incident_reports)
JOIN fixes USING (mmsi)
WHERE abs(offset_s) <= 600
