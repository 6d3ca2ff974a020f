SELECT *, count(*) OVER (PARTITION BY scope) AS n_qualified
FROM scoped_events
QUALIFY row_number() OVER (PARTITION BY scope ORDER BY collision_score DESC, mmsi1, mmsi2) = 1
