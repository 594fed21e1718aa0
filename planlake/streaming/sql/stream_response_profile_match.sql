SELECT
    request_id,
    CASE
        WHEN captured_at IS NULL THEN 'no_profile'
        WHEN fetched_at IS NULL THEN 'no_response'
        WHEN abs(epoch_us(captured_at) - epoch_us(fetched_at)) <= 600000000 THEN 'paired'
        ELSE 'late'
    END AS outcome,
    timezone('UTC', fetched_at) AS fetched_at,
    http_status,
    timezone('UTC', captured_at) AS captured_at,
    user_name,
    state_uf
FROM api_responses
FULL JOIN user_profiles USING (request_id)
