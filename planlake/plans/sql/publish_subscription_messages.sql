WITH pairs AS (
    SELECT
        r.* EXCLUDE (address, birth_date, gender, state_uf, user_name),
        p.* EXCLUDE (request_id),
        (epoch_us(fetched_at) % 1000 + 1000) % 1000 AS spare_us,
        (epoch_us(fetched_at) - spare_us) // 1000 AS whole_ms
    FROM response_records r
    JOIN user_profiles p USING (request_id)
    WHERE readable
)
SELECT
    request_id,
    regexp_replace(address, '[\r\n]', ' ', 'g') AS address,
    strftime(birth_date, '%Y-%m-%d') AS birth_date,
    strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS createdat,
    gender, id, payment_method, payment_term, plan, state_uf, status, subscription_term, uid,
    whole_ms + (spare_us > 500 OR (spare_us = 500 AND whole_ms % 2 <> 0))::INTEGER AS updatedat,
    user_name
FROM pairs
