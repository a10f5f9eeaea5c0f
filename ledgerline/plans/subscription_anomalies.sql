-- Subscriptions breaking basic rules, one row per rule broken.
SELECT subscription_id, 'missing_start' AS issue FROM subscriptions WHERE start_date IS NULL
UNION ALL SELECT subscription_id, 'inverted_period' FROM subscriptions WHERE end_date < start_date
UNION ALL SELECT subscription_id, 'negative_mrr' FROM subscriptions WHERE mrr_amount < 0
UNION ALL SELECT subscription_id, 'arr_mismatch' FROM subscriptions WHERE arr_amount <> mrr_amount * 12
UNION ALL SELECT subscription_id, 'churn_flag_open' FROM subscriptions WHERE churn_flag AND end_date IS NULL
UNION ALL SELECT subscription_id, 'ended_without_flag' FROM subscriptions WHERE end_date IS NOT NULL AND churn_flag = FALSE
UNION ALL SELECT s.subscription_id, 'orphan_account' FROM subscriptions s
WHERE s.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id)
