SELECT uid, message_id, plan, sla, status, payment_method, state_uf, updated_at
FROM last_updates
