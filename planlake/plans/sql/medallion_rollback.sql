WITH versions (version, operation, committed_at, origin) AS (
    VALUES
        (0, 'overwrite', TIMESTAMP '2024-05-01', 'archive'),
        (1, 'overwrite', TIMESTAMP '2024-05-03', 'landing'),
        (2, 'restore', TIMESTAMP '2024-05-04', 'archive')
),
loaded AS (
    SELECT unnest(['bronze', 'silver', 'gold']) AS zone, *
    FROM (SELECT 'archive' AS origin, plan FROM archive UNION ALL SELECT origin, plan FROM landing_records)
)
SELECT
    zone, version::BIGINT AS version, operation, committed_at, plan,
    CASE WHEN zone = 'gold' THEN count(plan) ELSE count(*) END AS n_records
FROM loaded
JOIN versions USING (origin)
GROUP BY zone, version, operation, committed_at, plan
