SELECT DISTINCT ON (mmsi1, mmsi2, e.mmsi) e.*, sent_at, ship_type, length_m, draught_m, destination
FROM event_vessels e
LEFT JOIN vessel_notices n ON n.mmsi = e.mmsi AND sent_at <= collision_time
ORDER BY sent_at DESC, received_at DESC NULLS LAST, ship_type DESC NULLS LAST, length_m DESC NULLS LAST,
    draught_m DESC NULLS LAST, destination DESC NULLS LAST
