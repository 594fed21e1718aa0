WITH gaps AS (
    SELECT *, update_ms - lag(update_ms) OVER (PARTITION BY uid ORDER BY step) AS gap_ms
    FROM updates
),
numbered AS (
    SELECT *, count(*) FILTER (gap_ms > 1800000) OVER (PARTITION BY uid ORDER BY step) AS burst
    FROM gaps
)
SELECT
    uid,
    min(updated_at) AS burst_start,
    max(updated_at) AS burst_end,
    count(*) AS n_updates,
    count(*) FILTER (status = 'Blocked') AS n_blocked
FROM numbered
GROUP BY uid, burst
HAVING n_updates > 1
