SELECT
    uid,
    updatedat,
    count(*) FILTER (origin = 'topic') AS n_topic,
    count(*) FILTER (origin = 'landing') AS n_landing,
    CASE
        WHEN n_landing = 0 THEN 'not_landed'
        WHEN n_topic = 0 THEN 'not_in_topic'
        ELSE 'count_differs'
    END AS finding
FROM (SELECT * FROM topic_records UNION ALL SELECT * FROM landing_records)
WHERE uid IS NOT NULL AND updatedat IS NOT NULL
GROUP BY uid, updatedat
HAVING n_topic <> n_landing
