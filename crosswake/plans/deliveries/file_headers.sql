SELECT file_name, line_no AS header_no, line_text AS header_line,
    [replace(lower(trim(ltrim(trim(n, ' '), '#'), ' ')), ' ', '_') FOR n IN string_split(line_text, ',')] AS headings,
    ['cog', 'latitude', 'longitude', 'mmsi', 'navigational_status', 'sog', 'timestamp', 'type_of_mobile'] AS required
FROM report_lines
QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
