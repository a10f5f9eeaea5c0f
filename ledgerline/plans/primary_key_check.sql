-- Subscription keys that an append of the deliveries would duplicate.
WITH k AS (
    SELECT subscription_id, 1 AS is_new FROM subscription_updates
    UNION ALL SELECT subscription_id, 0 FROM subscriptions
)
SELECT subscription_id, CAST(sum(is_new) AS BIGINT) AS new_rows, CAST(sum(1 - is_new) AS BIGINT) AS stored_rows
FROM k GROUP BY subscription_id
HAVING (subscription_id IS NULL AND sum(is_new) > 0) OR (subscription_id IS NOT NULL AND count(*) > 1)
