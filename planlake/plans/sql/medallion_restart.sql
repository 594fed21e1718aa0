WITH first_run AS (
    SELECT * FROM landing_records WHERE hour_folder = (SELECT min(hour_folder) FROM landing_lines)
)
SELECT moment, zone, n_rows, n_with_plan
FROM
    (VALUES ('stopped'), ('restarted')) moments (moment),
    (VALUES ('bronze'), ('silver')) zones (zone),
    (SELECT count(*) AS n_rows, count(plan) AS n_with_plan FROM landing_records)
UNION ALL
SELECT 'stopped', 'gold', count(DISTINCT [plan]), count(plan) FROM first_run
UNION ALL
SELECT 'restarted', 'gold', count(DISTINCT [plan]), count(plan) FROM landing_records
