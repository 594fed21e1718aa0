SELECT
    line_id, hour_folder, file_name,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN coalesce(uid, '') = '' THEN 'no_uid'
        WHEN id IS NULL THEN 'bad_id'
        WHEN coalesce(plan, '') = '' THEN 'no_plan'
        WHEN updated_at IS NULL THEN 'bad_update_time'
    END AS reason,
    line_text
FROM landing_records
WHERE reason IS NOT NULL
