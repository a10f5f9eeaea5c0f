-- Raw spellings of the categorical labels with their canonical forms.
WITH raw AS (
    SELECT 'accounts' AS table_name, 'industry' AS column_name, industry AS raw_value FROM accounts
    UNION ALL SELECT 'accounts', 'referral_source', referral_source FROM accounts
    UNION ALL SELECT 'accounts', 'plan_tier', plan_tier FROM accounts
    UNION ALL SELECT 'subscriptions', 'plan_tier', plan_tier FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'billing_frequency', billing_frequency FROM subscriptions
    UNION ALL SELECT 'feature_usage', 'feature_name', feature_name FROM feature_usage
    UNION ALL SELECT 'support_tickets', 'priority', priority FROM support_tickets
    UNION ALL SELECT 'churn_events', 'reason_code', reason_code FROM churn_events
)
SELECT table_name, column_name, raw_value,
       nullif(lower(trim(raw_value)), '') AS canonical,
       count(*) AS rows,
       raw_value IS DISTINCT FROM nullif(lower(trim(raw_value)), '') AS is_variant
FROM raw GROUP BY 1, 2, 3
