-- Close pairs of reports with the start of their episode as scope.
WITH steps AS (
    SELECT *, lag(time1) OVER (PARTITION BY mmsi1, mmsi2 ORDER BY time1) AS time0
    FROM close_ping_pairs_across_cells
)
SELECT max(if(seconds(time1) - seconds(time0) <= 600, NULL, time1)) OVER pair AS scope, * EXCLUDE (time0)
FROM steps
WINDOW pair AS (PARTITION BY mmsi1, mmsi2 ORDER BY time1)
