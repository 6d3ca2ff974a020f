SELECT mmsi,
    last(vessel_name ORDER BY sent_at, vessel_name) FILTER (vessel_name IS NOT NULL) AS vessel_name,
    last(callsign ORDER BY sent_at, callsign) FILTER (callsign IS NOT NULL) AS callsign,
    last(ship_type ORDER BY sent_at, ship_type) FILTER (ship_type IS NOT NULL) AS ship_type,
    last(length_m ORDER BY sent_at, length_m) FILTER (length_m IS NOT NULL) AS length_m,
    last(width_m ORDER BY sent_at, width_m) FILTER (width_m IS NOT NULL) AS width_m,
    last(draught_m ORDER BY sent_at, draught_m) FILTER (draught_m IS NOT NULL) AS draught_m,
    last(destination ORDER BY sent_at, destination) FILTER (destination IS NOT NULL) AS destination,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM vessel_notices
WHERE mmsi IS NOT NULL AND sent_at IS NOT NULL
GROUP BY mmsi
