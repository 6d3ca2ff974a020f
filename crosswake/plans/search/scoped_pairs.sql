-- Each vessel pair with its summary, features, score and the gates it fails.
WITH summaries AS (
    SELECT scope, mmsi1, mmsi2, arg_min(name1, time1) AS name1, arg_min(name2, time1) AS name2,
        count(*) AS n_points,
        count(*) FILTER (is_local_min) AS num_minima,
        bool_or(is_approach)::INT AS has_approach,
        bool_or(is_departure)::INT AS has_departure,
        max(seconds(time1)) - min(seconds(time1)) AS time_span_s,
        min(dist_km) AS min_dist, max(dist_km) AS max_dist, stddev_samp(dist_km) AS dist_stddev,
        max(closing_speed) AS max_closing_spd,
        count(*) FILTER (cpa_valid) AS n_cpa_valid,
        count(*) FILTER (cog_differs) AS n_cog_differs,
        min(cpa_dist_km) FILTER (cpa_valid) AS best_cpa_km
    FROM scoped_signals
    GROUP BY ALL
)
SELECT *,
    max_dist - min_dist AS v_depth_km,
    ln(1 + n_cpa_valid) / ln(1 + n_points) AS cpa_valid_frac,
    n_cog_differs / n_points AS cog_diff_frac,
    n_points / (time_span_s + 1) AS burst_compactness,
    if(min_dist < 0.05, 1 / (dist_stddev + 1e-6), 0) AS collision_spike,
    (
        5 / (min_dist + 1e-6) + 10 * cpa_valid_frac ** 3 + 2 * v_depth_km + 1.5 * cog_diff_frac
        + 100 * ln(1 + burst_compactness) + 10 * ln(1 + collision_spike)
        - if(time_span_s > 600, 20, 0) + if(min_dist <= 0.03 AND best_cpa_km <= 0.02, 20, 0)
    ) * if(min_dist < 0.05 AND v_depth_km > 0.05 AND cpa_valid_frac > 0.5, 2, 1)
        + if(time_span_s <= 120 AND cog_diff_frac >= 0.8 AND cpa_valid_frac >= 0.8, 30, 0) AS collision_score,
    list_distinct([
        if(has_approach = 1 OR has_departure = 1 OR num_minima >= 1, NULL, 'shape'),
        if(n_points >= 2, NULL, 'points'),
        if(time_span_s <= 1800, NULL, 'span'),
        if(min_dist <= 0.15, NULL, 'distance'),
        if(v_depth_km >= 0.001, NULL, 'depth'),
        if(max_closing_spd >= 0, NULL, 'closing'),
        if(cog_diff_frac >= 0.2, NULL, 'course'),
        if(dist_stddev >= 0.001, NULL, 'spread'),
        if(cpa_valid_frac >= 0.1, NULL, 'cpa')
    ]) AS failed_gates
FROM summaries
