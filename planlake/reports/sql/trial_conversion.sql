WITH trials AS (
    SELECT * FROM updates WHERE plan = 'Free Trial' QUALIFY step = min(step) OVER (PARTITION BY uid)
),
waits AS (
    SELECT
        date_trunc('month', updated_at)::DATE AS trial_month,
        payment_method,
        (
            SELECT min(u.update_ms)
            FROM updates u
            WHERE u.uid = t.uid AND u.step > t.step AND u.status = 'Active' AND u.price > 0
        ) - update_ms AS wait_ms
    FROM trials t
)
SELECT
    trial_month,
    payment_method,
    count(*) AS n_trials,
    count(*) FILTER (wait_ms <= 2592000000) AS n_converted,
    n_converted / n_trials AS conversion_rate,
    avg(wait_ms / 3600000) FILTER (wait_ms <= 2592000000) AS mean_hours
FROM waits
GROUP BY trial_month, payment_method
