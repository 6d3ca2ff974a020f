WITH together AS (
    SELECT *, time_bucket - lag(time_bucket) OVER (PARTITION BY mmsi1, mmsi2 ORDER BY time_bucket) AS step
    FROM contemporaries
    WHERE mmsi1 < mmsi2 AND cog1 <= 359.9 AND cog2 <= 359.9 AND dist_km <= 0.2 AND turn(cog1, cog2) <= 10
), runs AS (
    SELECT *, max(if(step <= 4, NULL, time_bucket)) OVER pair AS first_bucket
    FROM together
    WINDOW pair AS (PARTITION BY mmsi1, mmsi2 ORDER BY time_bucket)
)
SELECT mmsi1, mmsi2, first_bucket, max(time_bucket) AS last_bucket, count(*) AS n_buckets,
    avg(dist_km) AS mean_dist_km, avg(sog1 + sog2) / 2 AS mean_sog
FROM runs
GROUP BY ALL
HAVING n_buckets >= 5
