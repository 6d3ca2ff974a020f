SELECT mmsi, reported_at, latitude, longitude, navigational_status, sog, cog, heading, vessel_name, destination
FROM judged_reports
WHERE is_under_way AND ok_area
