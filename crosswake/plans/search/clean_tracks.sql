SELECT * EXCLUDE (scope) FROM scoped_tracks
