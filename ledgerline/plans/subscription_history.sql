-- Every subscription version with its validity interval.
WITH v AS (
    SELECT DISTINCT * FROM (SELECT * FROM subscriptions UNION ALL SELECT * FROM subscription_updates) u
)
SELECT subscription_id, account_id, start_date, end_date, plan_tier, seats, mrr_amount, arr_amount,
       is_trial, upgrade_flag, downgrade_flag, churn_flag, billing_frequency, auto_renew_flag,
       ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY subscription_id ORDER BY ingested_at) AS valid_to,
       lead(ingested_at) OVER (PARTITION BY subscription_id ORDER BY ingested_at) IS NULL AS is_current
FROM v
