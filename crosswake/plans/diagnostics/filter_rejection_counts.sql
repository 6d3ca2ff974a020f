WITH outcomes AS (
    SELECT [ok_complete, ok_mobile, ok_course, ok_status, ok_name, ok_mmsi, ok_speed, ok_area] AS passed
    FROM judged_reports
), rules AS (
    SELECT unnest(range(1, 9))::INT AS rule_no,
        unnest(['complete', 'mobile', 'course', 'status', 'name', 'mmsi', 'speed', 'area']) AS rule_name
)
SELECT rule_no, rule_name, count(passed) AS n_failed,
    count(*) FILTER (list_position(passed, false) = rule_no) AS n_first
FROM rules
LEFT JOIN outcomes ON NOT passed[rule_no]
GROUP BY rule_no, rule_name
