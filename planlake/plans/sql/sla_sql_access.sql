SELECT
    id AS subscription_id,
    uid AS subscription_uid,
    plan AS subscription_plan,
    sla AS subscription_sla
FROM archive
