-- Churn events breaking consistency rules, one row per rule broken.
SELECT e.churn_event_id, 'unknown_account' AS issue FROM churn_events e
WHERE e.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = e.account_id)
UNION ALL
SELECT e.churn_event_id, 'before_signup' FROM churn_events e JOIN accounts a ON a.account_id = e.account_id
WHERE e.churn_date < a.signup_date
UNION ALL
SELECT e.churn_event_id, 'still_subscribed' FROM churn_events e
WHERE EXISTS (SELECT 1 FROM subscriptions s
              WHERE s.account_id = e.account_id AND s.start_date <= e.churn_date
                AND (s.end_date IS NULL OR s.end_date > e.churn_date))
UNION ALL
SELECT churn_event_id, 'missing_date' FROM churn_events WHERE churn_date IS NULL
