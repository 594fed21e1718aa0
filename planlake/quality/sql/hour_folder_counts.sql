SELECT
    strftime(timezone('America/Sao_Paulo', received_at), '%Y/%m/%d/%H') AS hour_folder,
    strftime(
        timezone('America/Sao_Paulo', received_at - INTERVAL 1 HOUR), '%Y/%m/%d/%H'
    ) AS previous_folder,
    count(*) AS n_rows,
    count(DISTINCT message_id) AS n_messages,
    min(received) AS first_received,
    max(received) AS last_received
FROM archive
GROUP BY ALL
