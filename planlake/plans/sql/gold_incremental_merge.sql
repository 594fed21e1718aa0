SELECT
    plan, state_uf, price, sla,
    count(plan) AS user_amount,
    count(plan) FILTER (origin = 'landing') AS added_amount
FROM (SELECT * FROM archive UNION ALL BY NAME SELECT * FROM landing_records)
GROUP BY ALL
