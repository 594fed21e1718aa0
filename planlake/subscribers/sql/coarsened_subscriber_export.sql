WITH people AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birth_date >= '1900'
            THEN (year(try_cast(birth_date AS DATE)) // 10 * 10)::INT
        END AS birth_decade
    FROM last_updates
),
first_try AS (
    SELECT *, count(*) OVER (PARTITION BY state_uf, birth_decade, gender) >= 10 AS at_0 FROM people
),
second_try AS (
    SELECT *, count(*) OVER (PARTITION BY at_0, birth_decade, gender) >= 10 AS at_1 FROM first_try
),
levelled AS (
    SELECT
        *,
        CASE
            WHEN at_0 THEN 0
            WHEN at_1 THEN 1
            WHEN count(*) OVER (PARTITION BY at_0, at_1, gender) >= 10 THEN 2
        END AS level
    FROM second_try
)
SELECT
    level,
    CASE WHEN level = 0 THEN state_uf END AS state_uf,
    CASE WHEN level <= 1 THEN birth_decade END AS birth_decade,
    gender, plan, status, payment_method
FROM levelled
WHERE level IS NOT NULL
