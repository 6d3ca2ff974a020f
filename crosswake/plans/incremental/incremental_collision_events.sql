SELECT * FROM all_collision_events
