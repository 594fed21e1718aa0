SELECT
    first(message_id ORDER BY received, message_id) AS message_id,
    min(received) AS received_at,
    address, birth_date, createdat, gender, id, payment_method, payment_term, plan, state_uf,
    status, subscription_term, uid, updatedat, user_name,
    count(*) AS n_copies
FROM archive
GROUP BY ALL
