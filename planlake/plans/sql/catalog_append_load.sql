SELECT plan, price, sla, count(plan)::INTEGER AS user_amount, state_uf
FROM landing_records
GROUP BY hour_folder, plan, price, sla, state_uf
