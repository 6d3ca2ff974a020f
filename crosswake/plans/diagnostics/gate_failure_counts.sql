SELECT gate, count(mmsi1) AS n_failed,
    count(*) FILTER (len(failed_gates) = 1) AS n_only,
    max(collision_score) FILTER (len(failed_gates) = 1) AS best_lost_score
FROM unnest(['shape', 'points', 'span', 'distance', 'depth', 'closing', 'course', 'spread', 'cpa']) AS gates(gate)
LEFT JOIN scoped_pairs ON list_contains(failed_gates, gate)
GROUP BY gate
