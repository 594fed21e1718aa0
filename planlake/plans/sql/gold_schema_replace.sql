SELECT plan, price, sla, gender, state_uf, count(plan) AS user_amount
FROM archive
GROUP BY ALL
