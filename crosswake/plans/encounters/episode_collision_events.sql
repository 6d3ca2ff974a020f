SELECT scope AS started_at, * EXCLUDE (scope) FROM rerun(scoped_events, scoped_ping_pairs, episode_ping_pairs)
