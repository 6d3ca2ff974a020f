-- The reports to search. Each value of scope is a search of its own; here there is just one.
SELECT 0 AS scope, * FROM judged_reports WHERE is_under_way AND ok_area
