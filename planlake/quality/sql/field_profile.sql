WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (message_id, received_at))::VARCHAR FROM subscription_events
),
counts AS (
    SELECT field_name, value, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    GROUP BY ALL
),
fields AS (
    SELECT column_name AS field_name
    FROM (DESCRIBE subscription_events)
    WHERE column_name NOT IN ('message_id', 'received_at')
)
SELECT
    field_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS n_empty,
    count(value) AS n_distinct,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM fields
LEFT JOIN counts USING (field_name)
GROUP BY field_name
