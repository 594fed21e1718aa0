SELECT
    uid, message_id, id, plan, status, payment_method, state_uf, price, sla, updated_at,
    step AS n_messages
FROM last_updates
