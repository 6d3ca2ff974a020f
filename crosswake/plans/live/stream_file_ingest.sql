SELECT file_name, utc_day(reported_at) AS report_day, count(*) AS n_rows, count(DISTINCT mmsi) AS n_vessels,
    min(reported_at) AS first_at, max(reported_at) AS last_at
FROM rerun(scoped_reports, position_reports, load_position_files)
GROUP BY ALL
