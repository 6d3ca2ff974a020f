SELECT * FROM clean_tracks WHERE NOT regexp_matches(lower(vessel_name), 'pilot|svitzer|loods|lootsman|\btug\b')
