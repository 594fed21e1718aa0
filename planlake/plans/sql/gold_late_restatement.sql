SELECT
    updated_at::DATE AS update_date,
    plan,
    count(*) FILTER (NOT late) AS first_amount,
    count(*) FILTER (late) AS late_amount,
    count(*) AS final_amount,
    max(received) FILTER (late) AS restated_at
FROM (SELECT DISTINCT *, received::DATE > updated_at::DATE AS late FROM archive)
WHERE updated_at IS NOT NULL
GROUP BY ALL
