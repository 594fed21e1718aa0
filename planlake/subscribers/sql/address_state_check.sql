SELECT
    state_uf,
    upper(nullif(regexp_extract(address, '/ ([A-Za-z]{2}) *\z', 1), '')) AS address_state,
    CASE
        WHEN state_uf = address_state THEN 'agree'
        WHEN state_uf <> address_state THEN 'differ'
        ELSE 'unknown'
    END AS finding,
    count(DISTINCT message_id) AS n_messages,
    count(DISTINCT uid) AS n_subscriptions
FROM subscription_events
GROUP BY ALL
