WITH near AS (
    SELECT DISTINCT ON (mmsi1, mmsi2, mmsi, reported_at) mmsi1, mmsi2, mmsi, reported_at, sog, cog
    FROM event_vessels
    JOIN position_reports USING (mmsi)
    WHERE sog BETWEEN 0 AND 40 AND abs(epoch_us(reported_at) - epoch_us(collision_time)) <= 600e6
    ORDER BY sog, cog NULLS LAST
), steered AS (
    SELECT mmsi1, mmsi2, mmsi, reported_at, lag(cog) OVER (PARTITION BY mmsi1, mmsi2, mmsi ORDER BY reported_at) AS cog0
    FROM near
    WHERE sog >= 1 AND cog BETWEEN 0 AND 359.9
)
SELECT mmsi1, mmsi2, mmsi,
    avg(sog) FILTER (reported_at <= collision_time) AS knots_before,
    avg(sog) FILTER (reported_at > collision_time) AS knots_after,
    min(sog) FILTER (reported_at > collision_time) AS least_knots_after,
    max(turn(cog, cog0)) AS max_turn_deg
FROM event_vessels
LEFT JOIN near USING (mmsi1, mmsi2, mmsi)
LEFT JOIN steered USING (mmsi1, mmsi2, mmsi, reported_at)
GROUP BY mmsi1, mmsi2, mmsi
