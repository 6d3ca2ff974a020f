WITH sources AS (
    SELECT mmsi1, mmsi2, mmsi, reported_at, phase, file_name, headings, fields, count(*) OVER point AS n_sources
    FROM rerun(event_trajectories, position_reports, lenient_lines)
    JOIN rerun(scoped_reports, position_reports, lenient_lines)
        USING (mmsi, reported_at, latitude, longitude, sog, cog, vessel_name)
    WINDOW point AS (PARTITION BY mmsi1, mmsi2, mmsi, reported_at)
    QUALIFY row_number() OVER (point ORDER BY file_name, line_text) = 1
)
SELECT mmsi1, mmsi2, mmsi, reported_at, unnest(headings) AS column_name, unnest(fields[:len(headings)]) AS column_text,
    phase, file_name, n_sources
FROM sources
