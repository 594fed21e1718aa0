SELECT
    line_id, hour_folder,
    address, birth_date, createdat, gender, id, payment_method, payment_term, plan, state_uf,
    status, subscription_term, uid, updatedat, user_name
FROM landing_records
WHERE NOT EXISTS (
    SELECT 1
    FROM completed_appends
    WHERE started_at >= landed_at
        AND strftime(timezone('America/Sao_Paulo', started_at), '%Y/%m/%d/%H') = hour_folder
)
