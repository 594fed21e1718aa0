WITH RECURSIVE kept AS (
    SELECT plan, lead(plan) OVER (PARTITION BY uid ORDER BY step) AS next_plan
    FROM updates
    WHERE plan IN (SELECT plan FROM plan_rules)
),
chances AS (
    SELECT
        a.plan AS source,
        b.plan AS target,
        coalesce(
            (SELECT avg((next_plan = b.plan)::INTEGER) FROM kept WHERE plan = a.plan),
            (a.plan = b.plan)::INTEGER
        ) AS chance
    FROM plan_rules a, plan_rules b
),
mixes (round_no, plan, share) AS (
    SELECT 0, r.plan, avg((k.plan = r.plan)::INTEGER)
    FROM plan_rules r, kept k
    WHERE next_plan IS NULL
    GROUP BY r.plan
    UNION ALL
    SELECT round_no + 1, target, sum(share * chance)
    FROM mixes
    JOIN chances ON plan = source
    WHERE round_no < 24
    GROUP BY round_no, target
)
SELECT * FROM mixes
