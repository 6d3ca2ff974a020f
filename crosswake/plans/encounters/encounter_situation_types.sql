WITH judged AS (
    SELECT DISTINCT ON (mmsi1, mmsi2, scope) *, scope AS started_at, turn(cog1, cog2) AS cog_diff
    FROM episode_ping_pairs
    WHERE cog1 <= 359.9 AND cog2 <= 359.9
    ORDER BY time1
)
SELECT mmsi1, mmsi2, started_at, time1 AS judged_at,
    CASE WHEN cog_diff IS NULL THEN 'unknown' WHEN cog_diff >= 170 THEN 'head_on'
        WHEN cog_diff < 67.5 THEN 'overtaking' ELSE 'crossing' END AS situation,
    cog_diff,
    sqrt(
        (sog2 * sin(radians(cog2)) - sog1 * sin(radians(cog1))) ** 2
        + (sog2 * cos(radians(cog2)) - sog1 * cos(radians(cog1))) ** 2
    ) AS relative_knots
FROM encounter_episodes
LEFT JOIN judged USING (mmsi1, mmsi2, started_at)
