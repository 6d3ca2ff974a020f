WITH steps AS (
    SELECT *, utc_day(reported_at) AS report_day,
        lag(reported_at) OVER (PARTITION BY mmsi, report_day ORDER BY reported_at) AS time_before
    FROM position_reports
    WHERE mmsi IS NOT NULL AND reported_at IS NOT NULL
)
SELECT mmsi, report_day, count(*) AS n_reports, count(DISTINCT reported_at) AS n_times,
    count(*) FILTER (on_earth(latitude, longitude) IS NOT TRUE) AS n_no_position,
    count(*) FILTER ((cog BETWEEN 0 AND 359.9) IS NOT TRUE) AS n_no_course,
    count(*) FILTER ((sog BETWEEN 0 AND 102.2) IS NOT TRUE) AS n_no_speed,
    count(*) FILTER (epoch_us(received_at) - epoch_us(reported_at) > 600e6) AS n_late,
    max(seconds(reported_at) - seconds(time_before)) FILTER (reported_at > time_before) AS longest_gap_s
FROM steps
GROUP BY ALL
