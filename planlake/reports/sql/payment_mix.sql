SELECT
    payment_method, payment_term, subscription_term,
    count(*) AS n_subscriptions,
    count(*) FILTER (status = 'Active') AS n_active,
    count(*) FILTER (status = 'Blocked') AS n_blocked,
    count(*) FILTER (status = 'Cancelled') AS n_cancelled,
    sum(if(status = 'Active', price, 0))::DECIMAL(18, 2) AS active_revenue,
    count(*) / sum(count(*)) OVER () AS subscription_share
FROM last_updates
GROUP BY payment_method, payment_term, subscription_term
