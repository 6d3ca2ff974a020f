SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS n_rows FROM position_reports
UNION ALL SELECT 2, 'filtered', count(*) FROM moving_vessels_in_area
UNION ALL SELECT 3, 'clean', count(*) FROM clean_tracks
UNION ALL SELECT 4, 'ping_pairs', count(*) FROM close_ping_pairs
UNION ALL SELECT 5, 'vessel_pairs', count(*) FROM vessel_pair_patterns
UNION ALL SELECT 6, 'qualified', count(*) FROM qualified_vessel_pairs
