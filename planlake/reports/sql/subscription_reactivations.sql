WITH stated AS (
    SELECT
        *,
        lag(status) OVER (PARTITION BY uid ORDER BY step) AS status_before,
        min(update_ms) FILTER (status <> 'Cancelled') OVER (PARTITION BY uid ORDER BY step DESC)
            - update_ms AS away_ms
    FROM updates
    WHERE status IS NOT NULL
)
SELECT
    date_trunc('month', updated_at)::DATE AS cancelled_month,
    count(*) AS n_cancellations,
    count(away_ms) AS n_returns,
    n_returns / n_cancellations AS return_rate,
    avg(away_ms) / 86400000 AS mean_days_away
FROM stated
WHERE status = 'Cancelled' AND status_before IS DISTINCT FROM 'Cancelled'
GROUP BY cancelled_month
