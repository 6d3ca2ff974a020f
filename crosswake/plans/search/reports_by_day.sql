SELECT utc_day(reported_at) AS scope, * FROM judged_reports WHERE is_under_way AND ok_area
