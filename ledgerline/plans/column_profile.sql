-- Rows, NULLs and distinct non-NULL values of every column of the six tables.
SELECT 'accounts' AS table_name, 'account_id' AS column_name, count(*) AS rows, count(*) - count(account_id) AS null_count, count(DISTINCT account_id) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'account_name' AS column_name, count(*) AS rows, count(*) - count(account_name) AS null_count, count(DISTINCT account_name) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'industry' AS column_name, count(*) AS rows, count(*) - count(industry) AS null_count, count(DISTINCT industry) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) - count(country) AS null_count, count(DISTINCT country) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'signup_date' AS column_name, count(*) AS rows, count(*) - count(signup_date) AS null_count, count(DISTINCT signup_date) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'referral_source' AS column_name, count(*) AS rows, count(*) - count(referral_source) AS null_count, count(DISTINCT referral_source) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'plan_tier' AS column_name, count(*) AS rows, count(*) - count(plan_tier) AS null_count, count(DISTINCT plan_tier) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'seats' AS column_name, count(*) AS rows, count(*) - count(seats) AS null_count, count(DISTINCT seats) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'is_trial' AS column_name, count(*) AS rows, count(*) - count(is_trial) AS null_count, count(DISTINCT is_trial) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'churn_flag' AS column_name, count(*) AS rows, count(*) - count(churn_flag) AS null_count, count(DISTINCT churn_flag) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) - count(ingested_at) AS null_count, count(DISTINCT ingested_at) AS distinct_count FROM accounts
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, count(*) AS rows, count(*) - count(subscription_id) AS null_count, count(DISTINCT subscription_id) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'account_id' AS column_name, count(*) AS rows, count(*) - count(account_id) AS null_count, count(DISTINCT account_id) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'start_date' AS column_name, count(*) AS rows, count(*) - count(start_date) AS null_count, count(DISTINCT start_date) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'end_date' AS column_name, count(*) AS rows, count(*) - count(end_date) AS null_count, count(DISTINCT end_date) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'plan_tier' AS column_name, count(*) AS rows, count(*) - count(plan_tier) AS null_count, count(DISTINCT plan_tier) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'seats' AS column_name, count(*) AS rows, count(*) - count(seats) AS null_count, count(DISTINCT seats) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'mrr_amount' AS column_name, count(*) AS rows, count(*) - count(mrr_amount) AS null_count, count(DISTINCT mrr_amount) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'arr_amount' AS column_name, count(*) AS rows, count(*) - count(arr_amount) AS null_count, count(DISTINCT arr_amount) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'is_trial' AS column_name, count(*) AS rows, count(*) - count(is_trial) AS null_count, count(DISTINCT is_trial) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'upgrade_flag' AS column_name, count(*) AS rows, count(*) - count(upgrade_flag) AS null_count, count(DISTINCT upgrade_flag) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'downgrade_flag' AS column_name, count(*) AS rows, count(*) - count(downgrade_flag) AS null_count, count(DISTINCT downgrade_flag) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'churn_flag' AS column_name, count(*) AS rows, count(*) - count(churn_flag) AS null_count, count(DISTINCT churn_flag) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'billing_frequency' AS column_name, count(*) AS rows, count(*) - count(billing_frequency) AS null_count, count(DISTINCT billing_frequency) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'auto_renew_flag' AS column_name, count(*) AS rows, count(*) - count(auto_renew_flag) AS null_count, count(DISTINCT auto_renew_flag) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) - count(ingested_at) AS null_count, count(DISTINCT ingested_at) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscription_updates' AS table_name, 'subscription_id' AS column_name, count(*) AS rows, count(*) - count(subscription_id) AS null_count, count(DISTINCT subscription_id) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'account_id' AS column_name, count(*) AS rows, count(*) - count(account_id) AS null_count, count(DISTINCT account_id) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'start_date' AS column_name, count(*) AS rows, count(*) - count(start_date) AS null_count, count(DISTINCT start_date) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'end_date' AS column_name, count(*) AS rows, count(*) - count(end_date) AS null_count, count(DISTINCT end_date) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'plan_tier' AS column_name, count(*) AS rows, count(*) - count(plan_tier) AS null_count, count(DISTINCT plan_tier) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'seats' AS column_name, count(*) AS rows, count(*) - count(seats) AS null_count, count(DISTINCT seats) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'mrr_amount' AS column_name, count(*) AS rows, count(*) - count(mrr_amount) AS null_count, count(DISTINCT mrr_amount) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'arr_amount' AS column_name, count(*) AS rows, count(*) - count(arr_amount) AS null_count, count(DISTINCT arr_amount) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'is_trial' AS column_name, count(*) AS rows, count(*) - count(is_trial) AS null_count, count(DISTINCT is_trial) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'upgrade_flag' AS column_name, count(*) AS rows, count(*) - count(upgrade_flag) AS null_count, count(DISTINCT upgrade_flag) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'downgrade_flag' AS column_name, count(*) AS rows, count(*) - count(downgrade_flag) AS null_count, count(DISTINCT downgrade_flag) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'churn_flag' AS column_name, count(*) AS rows, count(*) - count(churn_flag) AS null_count, count(DISTINCT churn_flag) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'billing_frequency' AS column_name, count(*) AS rows, count(*) - count(billing_frequency) AS null_count, count(DISTINCT billing_frequency) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'auto_renew_flag' AS column_name, count(*) AS rows, count(*) - count(auto_renew_flag) AS null_count, count(DISTINCT auto_renew_flag) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'subscription_updates' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) - count(ingested_at) AS null_count, count(DISTINCT ingested_at) AS distinct_count FROM subscription_updates
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_id' AS column_name, count(*) AS rows, count(*) - count(usage_id) AS null_count, count(DISTINCT usage_id) AS distinct_count FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'subscription_id' AS column_name, count(*) AS rows, count(*) - count(subscription_id) AS null_count, count(DISTINCT subscription_id) AS distinct_count FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_date' AS column_name, count(*) AS rows, count(*) - count(usage_date) AS null_count, count(DISTINCT usage_date) AS distinct_count FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'feature_name' AS column_name, count(*) AS rows, count(*) - count(feature_name) AS null_count, count(DISTINCT feature_name) AS distinct_count FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_count' AS column_name, count(*) AS rows, count(*) - count(usage_count) AS null_count, count(DISTINCT usage_count) AS distinct_count FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'usage_duration_secs' AS column_name, count(*) AS rows, count(*) - count(usage_duration_secs) AS null_count, count(DISTINCT usage_duration_secs) AS distinct_count FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'error_count' AS column_name, count(*) AS rows, count(*) - count(error_count) AS null_count, count(DISTINCT error_count) AS distinct_count FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'is_beta_feature' AS column_name, count(*) AS rows, count(*) - count(is_beta_feature) AS null_count, count(DISTINCT is_beta_feature) AS distinct_count FROM feature_usage
UNION ALL
SELECT 'feature_usage' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) - count(ingested_at) AS null_count, count(DISTINCT ingested_at) AS distinct_count FROM feature_usage
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, count(*) AS rows, count(*) - count(ticket_id) AS null_count, count(DISTINCT ticket_id) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'account_id' AS column_name, count(*) AS rows, count(*) - count(account_id) AS null_count, count(DISTINCT account_id) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'submitted_at' AS column_name, count(*) AS rows, count(*) - count(submitted_at) AS null_count, count(DISTINCT submitted_at) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'closed_at' AS column_name, count(*) AS rows, count(*) - count(closed_at) AS null_count, count(DISTINCT closed_at) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'resolution_time_hours' AS column_name, count(*) AS rows, count(*) - count(resolution_time_hours) AS null_count, count(DISTINCT resolution_time_hours) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'priority' AS column_name, count(*) AS rows, count(*) - count(priority) AS null_count, count(DISTINCT priority) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'first_response_time_minutes' AS column_name, count(*) AS rows, count(*) - count(first_response_time_minutes) AS null_count, count(DISTINCT first_response_time_minutes) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'satisfaction_score' AS column_name, count(*) AS rows, count(*) - count(satisfaction_score) AS null_count, count(DISTINCT satisfaction_score) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'escalation_flag' AS column_name, count(*) AS rows, count(*) - count(escalation_flag) AS null_count, count(DISTINCT escalation_flag) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) - count(ingested_at) AS null_count, count(DISTINCT ingested_at) AS distinct_count FROM support_tickets
UNION ALL
SELECT 'churn_events' AS table_name, 'churn_event_id' AS column_name, count(*) AS rows, count(*) - count(churn_event_id) AS null_count, count(DISTINCT churn_event_id) AS distinct_count FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'account_id' AS column_name, count(*) AS rows, count(*) - count(account_id) AS null_count, count(DISTINCT account_id) AS distinct_count FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'churn_date' AS column_name, count(*) AS rows, count(*) - count(churn_date) AS null_count, count(DISTINCT churn_date) AS distinct_count FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'reason_code' AS column_name, count(*) AS rows, count(*) - count(reason_code) AS null_count, count(DISTINCT reason_code) AS distinct_count FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'refund_amount_usd' AS column_name, count(*) AS rows, count(*) - count(refund_amount_usd) AS null_count, count(DISTINCT refund_amount_usd) AS distinct_count FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'preceding_upgrade_flag' AS column_name, count(*) AS rows, count(*) - count(preceding_upgrade_flag) AS null_count, count(DISTINCT preceding_upgrade_flag) AS distinct_count FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'preceding_downgrade_flag' AS column_name, count(*) AS rows, count(*) - count(preceding_downgrade_flag) AS null_count, count(DISTINCT preceding_downgrade_flag) AS distinct_count FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'is_reactivation' AS column_name, count(*) AS rows, count(*) - count(is_reactivation) AS null_count, count(DISTINCT is_reactivation) AS distinct_count FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'feedback_text' AS column_name, count(*) AS rows, count(*) - count(feedback_text) AS null_count, count(DISTINCT feedback_text) AS distinct_count FROM churn_events
UNION ALL
SELECT 'churn_events' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) - count(ingested_at) AS null_count, count(DISTINCT ingested_at) AS distinct_count FROM churn_events
