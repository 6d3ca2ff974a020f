WITH tidied AS (
    SELECT mmsi, sent_at,
        min(translate(trim(vessel_name, ' @'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS tidy
    FROM vessel_notices
    WHERE mmsi IS NOT NULL AND sent_at IS NOT NULL AND trim(vessel_name, ' @') <> ''
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY sent_at)
        - row_number() OVER (PARTITION BY mmsi, tidy ORDER BY sent_at) AS run
    FROM tidied
)
SELECT mmsi, min(sent_at) AS valid_from, lead(min(sent_at)) OVER (PARTITION BY mmsi ORDER BY min(sent_at)) AS valid_to,
    tidy AS vessel_name, count(*) AS n_notices
FROM runs
GROUP BY mmsi, tidy, run
