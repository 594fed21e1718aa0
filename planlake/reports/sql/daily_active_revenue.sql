WITH days AS (
    SELECT unnest(generate_series(min(received)::DATE, max(received), INTERVAL 1 DAY)) AS day
    FROM archive
),
states AS (
    SELECT day::DATE AS report_date, plan, status, price
    FROM days
    JOIN updates ON updated_at::DATE <= day
    QUALIFY step = max(step) OVER (PARTITION BY day, uid)
)
SELECT report_date, plan, count(*) AS n_active, sum(price)::DECIMAL(18, 2) AS revenue
FROM states
WHERE status = 'Active'
GROUP BY ALL
