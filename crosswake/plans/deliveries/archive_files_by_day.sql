SELECT utc_day(reported_at) AS report_day, count(*) AS n_rows, count(DISTINCT mmsi) AS n_vessels,
    count(DISTINCT file_name) AS n_files, min(reported_at) AS first_at, max(reported_at) AS last_at
FROM load_position_files
WHERE reported_at IS NOT NULL AND mmsi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
