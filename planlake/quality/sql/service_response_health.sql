SELECT
    date_trunc('hour', timezone('UTC', r.fetched_at)) AS hour_start,
    count(*) AS n_requests,
    count(*) FILTER (r.http_status IS NULL) AS n_timed_out,
    count(*) FILTER (r.http_status >= 400) AS n_refused,
    count(*) FILTER (NOT r.readable) AS n_undecoded,
    count(*) FILTER (r.readable AND p.request_id IS NULL) AS n_without_profile,
    count(*) FILTER (r.readable AND p.request_id IS NOT NULL) AS n_publishable
FROM response_records r
LEFT JOIN user_profiles p ON p.request_id = r.request_id
GROUP BY ALL
