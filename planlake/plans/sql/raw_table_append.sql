SELECT
    address, birth_date, createdat, gender, id, payment_method, payment_term, plan, state_uf,
    status, subscription_term, uid, updatedat, user_name
FROM (SELECT * FROM subscription_events UNION ALL BY NAME SELECT * FROM landing_records)
