WITH onward AS (
    SELECT mmsi, port_id AS from_port_id, departed_at,
        lead(port_id) OVER vessel AS to_port_id, lead(arrived_at) OVER vessel AS reached_at
    FROM port_calls
    WINDOW vessel AS (PARTITION BY mmsi ORDER BY arrived_at)
), trips AS (
    SELECT *, seconds(reached_at) - seconds(departed_at) AS trip_s, (
        SELECT count(*)
        FROM episode_sides e
        WHERE e.mmsi = o.mmsi AND closest_at > departed_at AND closest_at < reached_at
    ) AS met
    FROM onward o
    WHERE from_port_id <> to_port_id AND trip_s <= 86400
)
SELECT from_port_id, to_port_id, count(*) AS n_trips, count(DISTINCT mmsi) AS n_vessels,
    median(trip_s) AS median_trip_s, sum(met)::BIGINT AS n_episodes
FROM trips
GROUP BY ALL
