WITH lives AS (
    SELECT
        first(sla ORDER BY step) AS sla,
        min(updated_at) FILTER (status = 'Cancelled') AS cancelled_at,
        (epoch_us(coalesce(cancelled_at, archive_end)) - epoch_us(min(updated_at)))
            // 86400000000 AS days
    FROM updates, (SELECT max(received) AS archive_end FROM archive)
    WHERE updated_at <= archive_end
    GROUP BY uid, archive_end
),
endings AS (
    SELECT
        sla,
        days::INTEGER AS duration_days,
        (SELECT count(*) FROM lives o WHERE o.sla = l.sla AND o.days >= l.days) AS n_at_risk,
        count(*) AS n_cancelled
    FROM lives l
    WHERE cancelled_at IS NOT NULL
    GROUP BY sla, days
)
SELECT
    *,
    product(1 - n_cancelled / n_at_risk) OVER (PARTITION BY sla ORDER BY duration_days) AS survival
FROM endings
