WITH people AS (
    SELECT
        sla,
        gender,
        try_strptime(birth_date, '%Y-%m-%d')::DATE AS born,
        CASE
            WHEN strftime(born, '%Y-%m-%d') = birth_date
                AND born BETWEEN DATE '1900-01-01' AND DATE '2024-05-01'
            THEN 2024 - year(born) - (strftime(born, '%m%d') > '0501')::INTEGER
        END AS age
    FROM last_updates
)
SELECT
    sla,
    gender,
    (age // 10 * 10)::INTEGER AS age_band,
    count(*) AS n_subscriptions,
    count(*) / sum(count(*)) OVER (PARTITION BY sla) AS sla_share
FROM people
GROUP BY sla, gender, age_band
