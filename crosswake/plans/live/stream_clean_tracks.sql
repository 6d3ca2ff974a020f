SELECT * FROM rerun(clean_tracks, position_reports, on_time_reports)
