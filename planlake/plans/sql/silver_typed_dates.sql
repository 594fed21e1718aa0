WITH parsed AS (
    SELECT DISTINCT
        *,
        try_strptime(birth_date, '%Y-%m-%d')::DATE AS any_birth,
        try_strptime(createdat, '%Y-%m-%d %H:%M:%S') AS any_start
    FROM archive
),
-- A text is exact if its value prints back as that text.
exact AS (
    SELECT
        *,
        CASE
            WHEN year(any_birth) >= 1900 AND strftime(any_birth, '%Y-%m-%d') = birth_date
            THEN any_birth
        END AS born,
        CASE
            WHEN year(any_start) >= 1900 AND strftime(any_start, '%Y-%m-%d %H:%M:%S') = createdat
            THEN any_start
        END AS created_at
    FROM parsed
)
SELECT
    message_id, uid, born AS birth_date, created_at, updated_at,
    CASE
        WHEN born <= received::DATE
        THEN year(received) - year(born)
            - (strftime(received, '%m%d') < strftime(born, '%m%d'))::INTEGER
    END::INTEGER AS age,
    (exact.birth_date IS NOT NULL AND born IS NULL)::INTEGER
        + (createdat IS NOT NULL AND created_at IS NULL)::INTEGER
        + (updatedat IS NOT NULL AND updated_at IS NULL)::INTEGER AS n_unparsed
FROM exact
