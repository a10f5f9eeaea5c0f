-- Per subscription, the latest version loaded at or before known_at.
WITH v AS (
    SELECT DISTINCT * FROM (SELECT * FROM subscriptions UNION ALL SELECT * FROM subscription_updates) u
    WHERE ingested_at <= ${known_at}
)
SELECT * FROM v
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY ingested_at DESC) = 1
