SELECT
    row_number() OVER (ORDER BY received DESC, message_id DESC)::INTEGER AS position,
    message_id,
    received AS received_at,
    uid AS subscription_uid,
    plan AS subscription_plan,
    sla AS subscription_sla,
    price AS subscription_price,
    state_uf
FROM (SELECT DISTINCT * FROM archive)
QUALIFY position <= 20
