SELECT * EXCLUDE (scope), mmsi1 || '_' || mmsi2 AS pair_id FROM scoped_ping_pairs
