SELECT plan, price, sla, count(plan) AS user_amount, max(received) AS bronze_event_time
FROM archive
GROUP BY ALL
