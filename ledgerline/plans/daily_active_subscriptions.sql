-- Distinct subscriptions and their accounts with usage, per day.
SELECT u.usage_date,
       count(DISTINCT u.subscription_id) AS active_subscriptions,
       count(DISTINCT s.account_id) AS active_accounts
FROM feature_usage u LEFT JOIN subscriptions s ON s.subscription_id = u.subscription_id
WHERE u.usage_date IS NOT NULL
GROUP BY u.usage_date
