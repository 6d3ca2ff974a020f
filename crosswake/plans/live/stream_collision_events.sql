SELECT * FROM rerun(episode_collision_events, position_reports, on_time_reports)
