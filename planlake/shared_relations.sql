-- Relations that every SQL definition may use beside the input tables.
WITH plan_rules (place, plan, price, sla) AS (
    VALUES
        (1, 'Basic', 6, 'Low'),
        (2, 'Bronze', 8, 'Normal'),
        (3, 'Business', 10, 'High'),
        (4, 'Diamond', 14, 'High'),
        (5, 'Essential', 9, 'Normal'),
        (6, 'Free Trial', 0, 'Low'),
        (7, 'Gold', 25, 'High'),
        (8, 'Platinum', 9, 'High'),
        (9, 'Premium', 13, 'High'),
        (10, 'Professional', 17, 'Normal'),
        (11, 'Silver', 11, 'Normal'),
        (12, 'Standard', 13, 'Normal'),
        (13, 'Starter', 5, 'Low'),
        (14, 'Student', 2, 'Low')
),

-- The archive with price, service level and, where it is usable, the update time in UTC.
archive AS (
    SELECT
        e.*,
        coalesce(r.price, 0)::DECIMAL(4, 2) AS price,
        coalesce(r.sla, 'Low') AS sla,
        timezone('UTC', received_at) AS received,
        CASE WHEN regexp_full_match(updatedat, '[0-9]{13}') THEN updatedat::BIGINT END AS update_ms,
        epoch_ms(update_ms) AS updated_at
    FROM subscription_events e
    LEFT JOIN plan_rules r USING (plan)
),

-- Each usable message once, numbered within its subscription.
updates AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY update_ms, message_id) AS step
    FROM (SELECT DISTINCT * FROM archive WHERE uid IS NOT NULL AND update_ms IS NOT NULL)
),

last_updates AS (
    SELECT * FROM updates QUALIFY step = max(step) OVER (PARTITION BY uid)
),

-- One version per UTC date of receipt.
daily_versions AS (
    SELECT
        received::DATE AS day,
        row_number() OVER (ORDER BY day) - 1 AS version,
        max(received) AS committed_at,
        count(*) AS n_rows
    FROM archive
    GROUP BY day
),

record_lines AS (
    SELECT *
    FROM landing_lines
    WHERE left(file_name, 1) NOT IN ('_', '.') AND NOT regexp_full_match(line_text, '[ \t]*')
),

distinct_messages AS (
    SELECT DISTINCT *, try(decode(payload)) AS payload_text FROM topic_messages
),

response_arrays AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN body END AS elements
    FROM api_responses
),

documents_to_decode AS (
    SELECT 'landing' AS origin, *, try_cast(line_text AS JSON) AS doc FROM record_lines
    UNION ALL BY NAME
    SELECT 'topic' AS origin, try_cast(payload_text AS JSON) AS doc FROM distinct_messages
    UNION ALL BY NAME
    SELECT 'response' AS origin, *, json_extract(elements, '$[0]') AS doc FROM response_arrays
),

decoded_fields AS (
    SELECT
        *,
        coalesce(json_type(doc) = 'OBJECT', false) AS readable,
        doc ->> '$.address' AS address,
        doc ->> '$.birth_date' AS birth_date,
        doc ->> '$.createdAt' AS createdat,
        doc ->> '$.gender' AS gender,
        CASE
            WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.id' AS BIGINT)
        END AS id,
        doc ->> '$.payment_method' AS payment_method,
        doc ->> '$.payment_term' AS payment_term,
        doc ->> '$.plan' AS plan,
        doc ->> '$.state_UF' AS state_uf,
        doc ->> '$.status' AS status,
        doc ->> '$.subscription_term' AS subscription_term,
        doc ->> '$.uid' AS uid,
        doc ->> '$.updatedAt' AS updatedat,
        doc ->> '$.user_name' AS user_name
    FROM documents_to_decode
),

decoded AS (
    SELECT
        d.*,
        coalesce(r.price, 0)::DECIMAL(4, 2) AS price,
        coalesce(r.sla, 'Low') AS sla,
        CASE
            WHEN regexp_full_match(updatedat, '[0-9]{13}') THEN epoch_ms(updatedat::BIGINT)
        END AS updated_at
    FROM decoded_fields d
    LEFT JOIN plan_rules r USING (plan)
),

landing_records AS (SELECT * FROM decoded WHERE origin = 'landing'),

topic_records AS (SELECT * FROM decoded WHERE origin = 'topic' AND readable),

response_records AS (SELECT * FROM decoded WHERE origin = 'response'),

completed_appends AS (SELECT * FROM job_runs WHERE job_name = 'append' AND outcome = 'succeeded')

