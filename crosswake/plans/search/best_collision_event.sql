SELECT * EXCLUDE (scope, collision_score, n_qualified) FROM scoped_best_events
