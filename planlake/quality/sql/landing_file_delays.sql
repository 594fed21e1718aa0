WITH files AS (
    SELECT hour_folder, file_name, count(*) AS n_lines, max(landed_at) AS landed
    FROM record_lines
    GROUP BY ALL
),
delays AS (
    SELECT
        *,
        strftime(timezone('America/Sao_Paulo', landed), '%Y/%m/%d/%H') > hour_folder AS late,
        strftime(timezone('America/Sao_Paulo', landed - INTERVAL 1 HOUR), '%Y/%m/%d/%H')
            > hour_folder AS overdue
    FROM files
)
SELECT
    hour_folder,
    count(*) AS n_files,
    count(*) FILTER (late) AS n_late_files,
    sum(n_lines)::BIGINT AS n_records,
    coalesce(sum(n_lines) FILTER (late), 0)::BIGINT AS n_late_records,
    coalesce(sum(n_lines) FILTER (overdue), 0)::BIGINT AS n_overdue_records,
    timezone('UTC', max(landed)) AS last_landed
FROM delays
GROUP BY ALL
