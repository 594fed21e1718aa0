SELECT
    grouping(plan, state_uf, gender)::INTEGER AS rolled_up,
    plan, state_uf, gender,
    count(*) AS n_subscriptions,
    sum(price)::DECIMAL(18, 2) AS revenue
FROM last_updates
WHERE status = 'Active'
GROUP BY CUBE (plan, state_uf, gender)
HAVING n_subscriptions > 0
