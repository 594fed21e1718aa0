WITH counted AS (
    SELECT *
    FROM (SELECT * FROM archive UNION ALL BY NAME SELECT * FROM landing_records)
    WHERE uid IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY uid, updated_at ORDER BY line_id DESC NULLS LAST, message_id DESC
    )
),
starts AS (
    SELECT *
    FROM counted
    QUALIFY [plan, status] IS DISTINCT FROM
        lag([plan, status]) OVER (PARTITION BY uid ORDER BY updated_at)
)
SELECT
    uid,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY uid ORDER BY updated_at) AS valid_to,
    plan,
    status
FROM starts
