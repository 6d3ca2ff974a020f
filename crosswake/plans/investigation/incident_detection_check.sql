WITH matched AS (
    SELECT incident_id, mmsi1, mmsi2, collision_time, collision_score,
        abs(epoch_us(occurred_at) - epoch_us(collision_time)) AS apart_us
    FROM incident_reports
    JOIN episode_collision_events
        ON (own_mmsi = mmsi1 AND other_mmsi = mmsi2) OR (own_mmsi = mmsi2 AND other_mmsi = mmsi1)
    WHERE apart_us <= 600e6
)
SELECT incident_id, outcome, if(mmsi1 IS NULL, 'missed', 'found') AS verdict,
    mmsi1, mmsi2, collision_time, collision_score
FROM incident_reports
LEFT JOIN matched USING (incident_id)
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY apart_us, collision_time) = 1
UNION ALL
SELECT NULL, NULL, 'unfiled', mmsi1, mmsi2, collision_time, collision_score
FROM episode_collision_events
ANTI JOIN matched USING (mmsi1, mmsi2, collision_time)
