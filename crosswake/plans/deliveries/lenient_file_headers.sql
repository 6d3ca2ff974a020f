SELECT * REPLACE ([
    replace(lower(trim(ltrim(
        trim(regexp_replace(trim(n, ' ' || chr(9)), '^"(.*)"$', '\1'), ' ' || chr(9)), '#'
    ), ' ')), ' ', '_')
    FOR n IN string_split(header_line, ',')
] AS headings)
FROM file_headers
