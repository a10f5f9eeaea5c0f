-- References that match no key, and those fixable by trimming and upper-casing.
WITH refs AS (
    SELECT 'subscriptions.account_id' AS reference, account_id AS value, 'a' AS target FROM subscriptions
    UNION ALL SELECT 'subscription_updates.account_id', account_id, 'a' FROM subscription_updates
    UNION ALL SELECT 'support_tickets.account_id', account_id, 'a' FROM support_tickets
    UNION ALL SELECT 'churn_events.account_id', account_id, 'a' FROM churn_events
    UNION ALL SELECT 'feature_usage.subscription_id', subscription_id, 's' FROM feature_usage
),
keys AS (
    SELECT 'a' AS target, account_id AS k FROM accounts
    UNION ALL SELECT 's', subscription_id FROM subscriptions
),
flagged AS (
    SELECT r.reference, r.value,
           r.value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.target = r.target AND k.k = r.value) AS orphan,
           (SELECT count(*) FROM keys k WHERE k.target = r.target AND upper(trim(k.k)) = upper(trim(r.value))) = 1 AS one_match
    FROM refs r
)
SELECT reference,
       count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_refs,
       count(*) FILTER (WHERE orphan) AS orphan_refs,
       count(*) FILTER (WHERE orphan AND one_match) AS fixable_refs,
       count(DISTINCT value) FILTER (WHERE orphan) AS orphan_keys
FROM flagged GROUP BY reference
