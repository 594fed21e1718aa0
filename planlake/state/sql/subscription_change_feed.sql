WITH week_ago AS (
    SELECT *
    FROM updates
    WHERE received <= (SELECT max(received) FROM archive) - INTERVAL 168 HOURS
    QUALIFY step = max(step) OVER (PARTITION BY uid)
)
SELECT
    n.uid,
    if(o.uid IS NULL, 'insert', 'update') AS change_type,
    o.plan AS old_plan,
    n.plan AS new_plan,
    o.status AS old_status,
    n.status AS new_status,
    o.state_uf AS old_state_uf,
    n.state_uf AS new_state_uf,
    n.updated_at
FROM last_updates n
LEFT JOIN week_ago o ON o.uid = n.uid
WHERE o.uid IS NULL
    OR [o.plan, o.status, o.state_uf] IS DISTINCT FROM [n.plan, n.status, n.state_uf]
