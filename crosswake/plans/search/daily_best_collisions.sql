SELECT scope AS report_day, * EXCLUDE (scope, n_qualified)
FROM rerun(scoped_best_events, scoped_reports, reports_by_day)
