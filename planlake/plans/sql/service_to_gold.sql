SELECT
    r.plan, r.price, r.sla, p.state_uf,
    count(DISTINCT date_trunc('hour', timezone('America/Sao_Paulo', fetched_at))) AS n_batches,
    count(r.plan) AS state_amount,
    (sum(count(r.plan)) OVER (PARTITION BY r.plan))::BIGINT AS plan_amount
FROM response_records r
JOIN user_profiles p USING (request_id)
WHERE r.readable
GROUP BY r.plan, r.price, r.sla, p.state_uf
