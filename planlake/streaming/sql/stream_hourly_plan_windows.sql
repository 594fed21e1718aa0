SELECT
    date_trunc('hour', updated_at) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    plan,
    count(DISTINCT message_id) AS n_updates,
    count(DISTINCT message_id) FILTER (status = 'Cancelled') AS n_cancelled,
    max(received) AS last_received
FROM archive
WHERE updated_at IS NOT NULL
GROUP BY ALL
