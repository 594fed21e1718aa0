SELECT
    received::DATE AS date, plan, price, sla,
    count(plan) AS user_amount,
    max(received) AS gold_event_time
FROM archive
GROUP BY ALL
