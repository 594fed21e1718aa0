SELECT version, committed_at, message_id, uid, plan, status, state_uf
FROM archive
JOIN daily_versions ON received::DATE = day
WHERE version = (
    SELECT max(version)
    FROM daily_versions
    WHERE committed_at <= (SELECT max(committed_at) FROM daily_versions) - INTERVAL 72 HOURS
)
