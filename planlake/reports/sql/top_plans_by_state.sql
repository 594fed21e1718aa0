WITH totals AS (
    SELECT state_uf, plan, count(*) AS n_subscriptions, sum(price)::DECIMAL(18, 2) AS revenue
    FROM last_updates
    WHERE status = 'Active' AND plan IS NOT NULL
    GROUP BY ALL
)
SELECT
    state_uf,
    row_number() OVER (PARTITION BY state_uf ORDER BY revenue DESC, plan)::INTEGER AS position,
    plan,
    n_subscriptions,
    revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY state_uf), 0) AS revenue_share
FROM totals
QUALIFY position <= 3
