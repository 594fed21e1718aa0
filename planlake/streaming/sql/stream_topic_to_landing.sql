SELECT
    strftime(timezone('America/Sao_Paulo', received_at), '%Y/%m/%d/%H') AS hour_folder,
    regexp_replace(payload_text, '[\r\n]', ' ', 'g') AS line_text
FROM distinct_messages
WHERE payload_text <> ''
