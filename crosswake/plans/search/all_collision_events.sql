SELECT * EXCLUDE (scope) FROM scoped_events
