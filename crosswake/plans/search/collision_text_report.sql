SELECT unnest(range(1, 14))::INT AS line_no, unnest([
    'COLLISION DETECTION RESULTS',
    repeat('=', 40),
    '',
    'Vessel A  : ' || name1,
    'MMSI A    : ' || mmsi1,
    'Vessel B  : ' || name2,
    'MMSI B    : ' || mmsi2,
    'Timestamp : ' || utc_label(collision_time),
    printf('Latitude  : %.6f', lat),
    printf('Longitude : %.6f', lon),
    printf('Distance  : %.1f m', distance_km * 1000),
    printf('CPA hits  : %d ping-pairs', confidence_hits),
    printf('Time span : %d s', time_span_s)
]) AS line_text
FROM best_collision_event
