-- The latest delivered version of every subscription.
WITH v AS (
    SELECT DISTINCT * FROM (SELECT * FROM subscriptions UNION ALL SELECT * FROM subscription_updates) u
)
SELECT * FROM v
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY ingested_at DESC) = 1
