SELECT
    unnest(['before', 'write_failed', 'switch_failed']) AS moment,
    'amount,plan' AS column_names,
    NULL::DATE AS date,
    plan,
    n_counted
FROM (SELECT plan, count(plan) AS n_counted FROM archive GROUP BY plan)
UNION ALL
SELECT 'after', 'date,plan,user_amount', received::DATE, plan, count(plan)
FROM archive
GROUP BY received::DATE, plan
