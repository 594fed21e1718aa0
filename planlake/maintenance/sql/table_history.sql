SELECT
    version,
    committed_at,
    'overwrite' AS operation,
    n_rows,
    lag(n_rows) OVER (ORDER BY version) AS previous_rows,
    version = max(version) OVER () AS is_current
FROM daily_versions
