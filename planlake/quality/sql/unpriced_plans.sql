WITH spellings AS (
    SELECT
        plan,
        count(*) AS n_rows,
        count(DISTINCT uid) AS n_subscriptions,
        max(received) AS last_received
    FROM archive
    WHERE plan NOT IN (SELECT plan FROM plan_rules)
    GROUP BY plan
),
-- DuckDB counts edits in bytes, so each wider character becomes one byte that no known plan has.
guesses AS (
    SELECT
        s.*,
        r.plan AS known,
        r.place,
        levenshtein(
            lower(trim(regexp_replace(s.plan, '[^\x00-\x7F]', '?', 'g'), ' ')), lower(r.plan)
        ) AS edits
    FROM spellings s, plan_rules r
)
SELECT
    plan, n_rows, n_subscriptions, last_received,
    first(known ORDER BY edits, place) FILTER (edits <= 2) AS likely_plan
FROM guesses
GROUP BY ALL
