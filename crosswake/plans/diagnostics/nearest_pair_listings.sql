WITH listed AS (
    SELECT 'all' AS listing, * REPLACE (
        round(dist_stddev, 6) AS dist_stddev, round(max_closing_spd, 6) AS max_closing_spd,
        round(cog_diff_frac, 3) AS cog_diff_frac, round(cpa_valid_frac, 3) AS cpa_valid_frac
    )
    FROM scoped_pairs
    UNION ALL
    SELECT 'qualified', * FROM scoped_pairs WHERE len(failed_gates) = 0
)
SELECT listing, row_number() OVER (PARTITION BY listing ORDER BY min_dist, mmsi1, mmsi2)::INT AS place,
    mmsi1, mmsi2, name1, name2, n_points, num_minima, has_approach, has_departure, time_span_s, min_dist,
    v_depth_km, dist_stddev, cog_diff_frac, cpa_valid_frac, max_closing_spd, best_cpa_km
FROM listed
QUALIFY place <= 50
