SELECT
    version,
    committed_at,
    n_rows AS rows_written,
    committed_at >= newest - INTERVAL 168 HOURS AS data_kept,
    CASE WHEN data_kept THEN n_rows ELSE 0 END AS rows_readable
FROM (SELECT *, max(committed_at) OVER () AS newest FROM daily_versions)
WHERE committed_at >= newest - INTERVAL 720 HOURS
