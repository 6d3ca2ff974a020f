-- Every non-empty data line with its values, also in files that are refused.
WITH split AS (
    SELECT *,
        list_has_all(headings, required) AND list_unique(headings) = len(headings) AS accepted,
        [
            nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
        ] AS fields
    FROM report_lines
    JOIN file_headers USING (file_name)
    WHERE line_no > header_no AND line_text <> ''
), texts AS (
    SELECT *,
        fields[list_position(headings, 'timestamp')] AS time_text,
        fields[list_position(headings, 'mmsi')] AS mmsi_text,
        fields[list_position(headings, 'sog')] AS sog_text,
        fields[list_position(headings, 'cog')] AS cog_text
    FROM split
)
SELECT *,
    CASE WHEN regexp_full_match(
        time_text, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d:\d\d|\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?'
    ) THEN try_strptime(
        time_text, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%g']
    ) AT TIME ZONE 'UTC' END AS reported_at,
    fields[list_position(headings, 'type_of_mobile')] AS type_of_mobile,
    CASE WHEN regexp_full_match(mmsi_text, '[+-]?\d+') THEN try_cast(mmsi_text AS BIGINT) END AS mmsi,
    try_cast(fields[list_position(headings, 'latitude')] AS DOUBLE) AS latitude,
    try_cast(fields[list_position(headings, 'longitude')] AS DOUBLE) AS longitude,
    fields[list_position(headings, 'navigational_status')] AS navigational_status,
    try_cast(sog_text AS DOUBLE) AS sog,
    try_cast(cog_text AS DOUBLE) AS cog,
    if(list_contains(headings, 'name'), fields[list_position(headings, 'name')], 'UNKNOWN') AS vessel_name
FROM texts
