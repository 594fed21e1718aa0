SELECT
    address, birth_date, createdat, gender, id, payment_method, payment_term, plan, state_uf,
    status, subscription_term, uid, updatedat, user_name,
    TIMESTAMP '2024-05-03' AS bronze_event_time
FROM landing_records
