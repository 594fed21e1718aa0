WITH steps AS (
    SELECT
        uid,
        lag(plan) OVER in_order AS from_plan,
        plan AS to_plan,
        (price - lag(price) OVER in_order)::DECIMAL(4, 2) AS price_change
    FROM updates
    WHERE plan IS NOT NULL
    WINDOW in_order AS (PARTITION BY uid ORDER BY step)
)
SELECT
    from_plan,
    to_plan,
    count(*) AS n_moves,
    count(DISTINCT uid) AS n_subscriptions,
    price_change,
    CASE sign(price_change) WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' ELSE 'lateral' END
        AS direction
FROM steps
WHERE from_plan <> to_plan
GROUP BY ALL
