WITH months AS (
    SELECT month_start, epoch_ms(month_start) AS opens, epoch_ms(month_start + INTERVAL 1 MONTH) AS closes
    FROM (
        SELECT unnest(generate_series(
            date_trunc('month', min(received))::TIMESTAMP, max(received), INTERVAL 1 MONTH
        )) AS month_start
        FROM archive
    )
),
held AS (
    SELECT *, lead(update_ms) OVER (PARTITION BY uid ORDER BY step) AS until_ms FROM updates
),
totals AS (
    SELECT
        uid, month_start, plan, price, closes - opens AS month_ms,
        sum(least(until_ms, closes) - greatest(update_ms, opens))::BIGINT AS active_ms
    FROM held
    JOIN months ON least(until_ms, closes) > greatest(update_ms, opens)
    WHERE status = 'Active'
    GROUP BY ALL
)
SELECT
    uid, month_start::DATE AS month_start, plan, price, active_ms,
    (((price * 200)::BIGINT * active_ms + month_ms) // (2 * month_ms) * 0.01)::DECIMAL(18, 2) AS charge
FROM totals
