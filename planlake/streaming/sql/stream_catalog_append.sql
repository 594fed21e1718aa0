SELECT plan, price, sla, count(plan)::INTEGER AS user_amount, state_uf
FROM topic_records
GROUP BY ALL
