SELECT * FROM clean_tracks
