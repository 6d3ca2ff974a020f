SELECT * FROM rerun(best_collision_event, position_reports, load_position_files)
