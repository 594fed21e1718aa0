SELECT
    uid,
    updated_at,
    count(DISTINCT [plan, status]) OVER same_instant AS n_states,
    message_id AS kept_message_id,
    plan AS kept_plan,
    status AS kept_status
FROM updates
WINDOW same_instant AS (PARTITION BY uid, update_ms)
QUALIFY n_states > 1 AND step = max(step) OVER same_instant
