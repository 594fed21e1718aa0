SELECT
    partition_no,
    lag(message_offset) OVER in_order + 1 AS first_missing,
    message_offset - 1 AS last_missing,
    message_offset - lag(message_offset) OVER in_order - 1 AS n_missing,
    timezone('UTC', lag(received_at) OVER in_order) AS received_before,
    timezone('UTC', received_at) AS received_after
FROM distinct_messages
WINDOW in_order AS (PARTITION BY partition_no ORDER BY message_offset)
QUALIFY n_missing > 0
