WITH hours AS (
    SELECT unnest(
        generate_series(date_trunc('hour', min(received)), max(received), INTERVAL 1 HOUR)
    ) AS hour_start
    FROM archive
),
counts AS (
    SELECT hour_start, count(received) AS n_rows
    FROM hours
    LEFT JOIN archive ON date_trunc('hour', received) = hour_start
    GROUP BY hour_start
),
compared AS (
    SELECT
        *,
        CASE WHEN count(*) OVER week = 7 THEN median(n_rows) OVER week END::BIGINT AS usual_rows
    FROM counts
    WINDOW week AS (
        PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    *,
    CASE
        WHEN usual_rows IS NULL THEN 'unknown'
        WHEN n_rows > 3 * usual_rows THEN 'spike'
        WHEN 3 * n_rows < usual_rows THEN 'drop'
        ELSE 'normal'
    END AS finding
FROM compared
