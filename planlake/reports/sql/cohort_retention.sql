WITH members AS (
    SELECT uid, date_trunc('week', min(updated_at))::DATE AS cohort_week FROM updates GROUP BY uid
),
weeks AS (
    SELECT
        *,
        unnest(
            generate_series(cohort_week, (SELECT max(received) FROM archive), INTERVAL 7 DAYS)
        )::DATE AS monday
    FROM members
),
states AS (
    SELECT cohort_week, monday, last(status ORDER BY step) AS status
    FROM weeks
    JOIN updates USING (uid)
    WHERE updated_at < monday + 7
    GROUP BY uid, cohort_week, monday
)
SELECT
    cohort_week,
    ((monday - cohort_week) // 7)::INTEGER AS week_no,
    count(*) AS cohort_size,
    count(*) FILTER (status IS DISTINCT FROM 'Cancelled') AS n_retained,
    n_retained / cohort_size AS retention
FROM states
GROUP BY cohort_week, monday
