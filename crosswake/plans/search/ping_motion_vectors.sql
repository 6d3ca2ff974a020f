SELECT mmsi, reported_at, latitude, longitude,
    (cog BETWEEN 0 AND 359.9) IS TRUE AS cog_known,
    if(cog_known, cog, 0) AS course,
    sog * 1.852 / 3600 * sin(radians(course)) AS vx,
    sog * 1.852 / 3600 * cos(radians(course)) AS vy,
    cell(latitude) AS lat_cell,
    cell(longitude) AS lon_cell,
    floor(seconds(reported_at) / 30)::BIGINT AS time_bucket
FROM position_reports
WHERE mmsi IS NOT NULL AND reported_at IS NOT NULL AND on_earth(latitude, longitude) AND sog >= 0.5 AND isfinite(sog)
    AND NOT regexp_matches(lower(vessel_name), 'pilot|svitzer|loods|lootsman|\btug\b')
