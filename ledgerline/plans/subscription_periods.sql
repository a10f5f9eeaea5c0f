-- Subscriptions without the auto-renew flag and load stamp, plus is_active.
SELECT subscription_id, account_id, plan_tier, seats, mrr_amount, arr_amount,
       start_date, end_date, billing_frequency, is_trial, upgrade_flag,
       downgrade_flag, churn_flag,
       CASE WHEN end_date IS NULL THEN TRUE ELSE FALSE END AS is_active
FROM subscriptions
