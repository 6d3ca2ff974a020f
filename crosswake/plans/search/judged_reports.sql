-- Every report with the outcome of each filter rule.
SELECT *,
    reported_at IS NOT NULL AND mmsi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS ok_complete,
    (type_of_mobile = 'Class A') IS TRUE AS ok_mobile,
    (cog BETWEEN 0 AND 360) IS TRUE AS ok_course,
    (navigational_status IN ('Under way using engine', 'Under way sailing')) IS TRUE AS ok_status,
    regexp_matches(lower(vessel_name), 'rescue|sar') IS FALSE AS ok_name,
    (mmsi BETWEEN 100000000 AND 999999999 AND mmsi NOT IN (111111111, 123456789, 999999999)) IS TRUE AS ok_mmsi,
    (sog BETWEEN 1 AND 40) IS TRUE AS ok_speed,
    CASE WHEN abs(latitude - 55.225) <= 0.93 AND abs(longitude - 14.245) <= 1.6
        THEN haversine_km(55.225, 14.245, latitude, longitude) <= 92.6 ELSE false END AS ok_area,
    ok_complete AND ok_mobile AND ok_course AND ok_status AND ok_name AND ok_mmsi AND ok_speed AS is_under_way
FROM position_reports
