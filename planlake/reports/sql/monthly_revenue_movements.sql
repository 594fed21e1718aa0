WITH months AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(received)), max(received), INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM archive
),
worth AS (
    SELECT
        month_start,
        coalesce(last(value ORDER BY step) FILTER (updated_at < month_start), 0) AS was,
        coalesce(last(value ORDER BY step), 0) AS became
    FROM months
    LEFT JOIN (SELECT *, if(status = 'Active', price, 0) AS value FROM updates)
        ON updated_at < month_start + INTERVAL 1 MONTH
    GROUP BY month_start, uid
)
SELECT
    month_start,
    sum(was)::DECIMAL(18, 2) AS opening,
    sum(if(was = 0, became, 0))::DECIMAL(18, 2) AS gained,
    sum(if(was > 0 AND became > was, became - was, 0))::DECIMAL(18, 2) AS expansion,
    sum(if(became > 0 AND became < was, was - became, 0))::DECIMAL(18, 2) AS contraction,
    sum(if(became = 0, was, 0))::DECIMAL(18, 2) AS lost,
    sum(became)::DECIMAL(18, 2) AS closing
FROM worth
GROUP BY month_start
