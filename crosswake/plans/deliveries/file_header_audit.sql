WITH repeats AS (
    SELECT file_name, heading
    FROM (SELECT file_name, unnest(headings) AS heading FROM file_headers)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT file_name, array_to_string(headings, ',') AS header_names,
    coalesce(array_to_string([n FOR n IN required IF NOT list_contains(headings, n)], ','), '') AS missing_names,
    (SELECT coalesce(string_agg(heading, ',' ORDER BY heading), '') FROM repeats r WHERE r.file_name = h.file_name)
        AS repeated_names,
    list_has_all(headings, required) AND list_unique(headings) = len(headings) AS accepted,
    list_contains(headings, 'name') AS has_name,
    (SELECT count(*) FROM report_lines l WHERE l.file_name = h.file_name AND line_no > header_no AND line_text <> '')
        AS n_data_lines
FROM file_headers h
