SELECT
    request_id,
    http_status,
    CASE
        WHEN coalesce(body, '') = '' THEN 'no_body'
        WHEN json_array_length(elements) = 0 THEN 'empty'
        WHEN readable THEN 'decoded'
        ELSE 'unreadable'
    END AS outcome,
    id, uid, plan, status, payment_method, subscription_term, payment_term
FROM response_records
