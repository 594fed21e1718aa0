SELECT
    hour_folder,
    count(*) AS raw_rows,
    count(DISTINCT [plan, state_uf]) AS plan_rows,
    count(plan) AS user_amount
FROM landing_records
GROUP BY hour_folder
