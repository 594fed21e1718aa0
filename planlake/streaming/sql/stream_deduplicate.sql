SELECT DISTINCT
    address, birth_date, createdat, gender, id, payment_method, payment_term, plan, state_uf,
    status, subscription_term, uid, updatedat, user_name
FROM topic_records
