WITH counted AS (
    SELECT * FROM updates QUALIFY step = max(step) OVER (PARTITION BY uid, update_ms)
),
starts AS (
    SELECT *
    FROM counted
    QUALIFY [plan, status] IS DISTINCT FROM
        lag([plan, status]) OVER (PARTITION BY uid ORDER BY step)
)
SELECT
    uid,
    row_number() OVER in_order AS period_no,
    plan,
    status,
    updated_at AS valid_from,
    lead(updated_at) OVER in_order AS valid_to,
    lead(updated_at) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY uid ORDER BY step)
