WITH RECURSIVE people AS (
    SELECT DISTINCT
        uid,
        nullif(user_name, '') AS name,
        nullif(birth_date, '') AS born,
        nullif(address, '') AS home
    FROM subscription_events
    WHERE uid IS NOT NULL
),
links AS (
    SELECT a.uid AS one, b.uid AS other FROM people a JOIN people b USING (name, born)
    UNION
    SELECT a.uid, b.uid FROM people a JOIN people b USING (name, home)
    UNION
    SELECT a.uid, b.uid FROM people a JOIN people b USING (born, home)
),
reachable (uid, member) AS (
    SELECT uid, uid FROM people
    UNION
    SELECT uid, other FROM reachable JOIN links ON member = one
)
SELECT uid, min(member) AS group_uid, count(*) AS group_size
FROM reachable
GROUP BY uid
