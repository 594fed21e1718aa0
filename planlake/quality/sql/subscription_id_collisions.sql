SELECT
    id,
    count(DISTINCT uid) AS n_uids,
    count(DISTINCT message_id) AS n_messages,
    first_uid,
    min(received) FILTER (uid <> first_uid) AS collided_at
FROM (
    SELECT *, first_value(uid) OVER (PARTITION BY id ORDER BY received, message_id) AS first_uid
    FROM archive
    WHERE id IS NOT NULL AND uid IS NOT NULL
)
GROUP BY id, first_uid
HAVING n_uids > 1
