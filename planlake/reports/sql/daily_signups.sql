WITH signups AS (
    SELECT state_uf, created_at::DATE AS signup_date
    FROM (SELECT *, try_strptime(createdat, '%Y-%m-%d %H:%M:%S') AS created_at FROM archive)
    WHERE uid IS NOT NULL
        AND strftime(created_at, '%Y-%m-%d %H:%M:%S') = createdat
        AND created_at BETWEEN TIMESTAMP '1900-01-01' AND received
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY created_at, message_id) = 1
)
SELECT DISTINCT
    state_uf,
    signup_date,
    count(*) OVER (PARTITION BY state_uf, signup_date) AS n_signups,
    count(*) OVER (
        PARTITION BY state_uf ORDER BY signup_date RANGE INTERVAL 6 DAYS PRECEDING
    ) AS signups_7d,
    count(*) OVER (PARTITION BY state_uf ORDER BY signup_date) AS signups_total
FROM signups
