SELECT
    plan, price, sla,
    count(plan) AS user_amount,
    TIMESTAMP '2024-05-03' AS bronze_event_time,
    TIMESTAMP '2024-05-03' AS silver_event_time,
    TIMESTAMP '2024-05-03' AS gold_event_time,
    DATE '2024-05-03' AS date
FROM landing_records
GROUP BY plan, price, sla
