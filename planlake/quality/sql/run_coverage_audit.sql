WITH runs AS (
    SELECT started_at, date_trunc('hour', timezone('UTC', started_at)) AS run_hour
    FROM completed_appends
),
sightings AS (
    SELECT
        hour_start,
        (SELECT count(*) FROM runs WHERE run_hour = hour_start) AS n_runs,
        (
            SELECT count(*) FROM runs WHERE run_hour = hour_start AND started_at >= received_at
        ) AS times_seen
    FROM (SELECT received_at, date_trunc('hour', received) AS hour_start FROM archive)
)
SELECT
    hour_start,
    n_runs,
    count(*) AS n_rows,
    count(*) FILTER (times_seen = 0) AS n_missed,
    count(*) FILTER (times_seen = 1) AS n_once,
    count(*) FILTER (times_seen > 1) AS n_repeated
FROM sightings
GROUP BY ALL
