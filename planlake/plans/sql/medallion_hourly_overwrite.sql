WITH runs AS (
    SELECT unnest([max(landed_at) - INTERVAL 1 HOUR, max(landed_at)]) AS run_time FROM landing_lines
),
last_loaded AS (
    SELECT run_time, strftime(timezone('America/Sao_Paulo', run_time), '%Y/%m/%d/%H') AS folder
    FROM runs
    WHERE folder IN (SELECT hour_folder FROM landing_lines)
    ORDER BY run_time DESC
    LIMIT 1
)
SELECT plan, price, sla, count(plan) AS user_amount, timezone('UTC', run_time) AS gold_event_time
FROM landing_records
JOIN last_loaded ON hour_folder = folder
GROUP BY ALL
