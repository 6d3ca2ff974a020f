WITH heard AS (
    SELECT mmsi, seconds(reported_at) AS s, bool_or(sog BETWEEN 1 AND 40) AS is_moving
    FROM on_time_reports
    WHERE mmsi IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lead(s) OVER (PARTITION BY mmsi ORDER BY s) AS next_s, max(s) OVER () AS now_s FROM heard
)
SELECT mmsi, to_timestamp(s) AS last_heard_at, to_timestamp(next_s) AS heard_again_at, next_s - s AS silence_s
FROM steps
WHERE is_moving AND coalesce(next_s, now_s) - s > 600
