WITH expired AS (
    SELECT uid, true AS is_expired
    FROM last_updates
    WHERE status = 'Cancelled'
        AND updated_at < (SELECT max(received) FROM archive) - INTERVAL 720 HOURS
)
SELECT
    e.* REPLACE (
        timezone('UTC', received_at) AS received_at,
        if(is_expired, NULL, address) AS address,
        if(is_expired, NULL, birth_date) AS birth_date,
        if(is_expired, NULL, user_name) AS user_name
    ),
    coalesce(is_expired, false) AS purged
FROM subscription_events e
LEFT JOIN expired USING (uid)
