SELECT
    plan,
    current_version,
    count(*) FILTER (version = current_version) AS current_rows,
    count(*) FILTER (version < current_version) AS previous_rows,
    current_rows - previous_rows AS row_change
FROM archive
JOIN (SELECT *, max(version) OVER () AS current_version FROM daily_versions) ON received::DATE = day
WHERE version >= current_version - 1
GROUP BY plan, current_version
