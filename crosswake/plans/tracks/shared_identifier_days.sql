WITH jumps AS (
    SELECT mmsi, utc_day(reported_at) AS report_day,
        if(is_jump AND leg_km > 1 AND reported_at > min(reported_at) OVER (PARTITION BY mmsi, report_day), leg_km, NULL)
            AS jump_km
    FROM track_legs
)
SELECT mmsi, report_day, count(*) AS n_fixes, count(jump_km) AS n_jumps, median(jump_km) AS median_jump_km
FROM jumps
GROUP BY ALL
HAVING n_jumps >= 10 AND 5 * n_jumps >= n_fixes
