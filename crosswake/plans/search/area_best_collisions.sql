SELECT scope AS area_id, * EXCLUDE (scope) FROM rerun(scoped_best_events, scoped_reports, reports_by_area)
