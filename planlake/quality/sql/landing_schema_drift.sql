SELECT
    hour_folder,
    field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    field.key IN (
        'address', 'birth_date', 'createdAt', 'gender', 'id', 'payment_method', 'payment_term',
        'plan', 'state_UF', 'status', 'subscription_term', 'uid', 'updatedAt', 'user_name'
    ) AS declared,
    count(*) AS n_lines,
    min(line_id) AS first_line_id
FROM (SELECT * FROM landing_records WHERE readable), json_each(doc) AS field
GROUP BY ALL
