SELECT
    id AS subscription_id,
    uid AS subscription_uid,
    plan AS subscription_plan,
    sla AS subscription_sla,
    price AS subscription_price,
    status AS subscription_status,
    payment_term AS subscription_payment_term,
    payment_method AS subscription_payment_method,
    subscription_term, user_name, birth_date, gender, address, state_uf, createdat, updatedat,
    received AS bronze_event_time,
    TIMESTAMP '2024-05-03' AS silver_event_time
FROM archive
