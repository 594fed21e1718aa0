SELECT DISTINCT uid, updated_at::DATE AS alert_date, status
FROM updates
WHERE status IN ('Blocked', 'Cancelled') AND sla = 'High'
