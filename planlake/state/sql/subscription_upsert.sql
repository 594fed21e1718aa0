WITH offered AS (
    SELECT *
    FROM landing_records
    WHERE uid IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY updated_at DESC, line_id DESC) = 1
)
SELECT
    uid, id, plan, status, payment_method, state_uf, updated_at,
    CASE
        WHEN origin IS NULL THEN 'kept'
        WHEN count(*) OVER (PARTITION BY uid) = 1 THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM (SELECT * FROM last_updates UNION ALL BY NAME SELECT * FROM offered)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY updated_at DESC, origin NULLS FIRST) = 1
