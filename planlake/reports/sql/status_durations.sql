WITH starts AS (
    SELECT *
    FROM updates
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY uid ORDER BY step)
),
spells AS (
    SELECT
        status,
        lead(status) OVER in_order AS next_status,
        lead(update_ms) OVER in_order - update_ms AS length_ms
    FROM starts
    WINDOW in_order AS (PARTITION BY uid ORDER BY step)
),
ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY status, next_status ORDER BY length_ms) AS n_within,
        count(*) OVER (PARTITION BY status, next_status) AS n_spells
    FROM spells
    WHERE next_status IS NOT NULL
)
SELECT
    status,
    next_status,
    n_spells,
    avg(length_ms) AS mean_ms,
    min(length_ms) FILTER (n_within * 2 >= n_spells) AS median_ms,
    min(length_ms) FILTER (n_within * 10 >= n_spells * 9) AS p90_ms,
    max(length_ms) AS max_ms
FROM ranked
GROUP BY ALL
