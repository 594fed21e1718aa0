SELECT plan, price, sla, count(plan) AS user_amount
FROM landing_records
GROUP BY ALL
