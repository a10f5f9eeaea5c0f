-- One wide row per account.
WITH sm AS (SELECT * FROM ${subscription_months} x),
cur AS (
    SELECT account_id, sum(mrr_amount) AS mrr FROM sm
    WHERE month = CAST(date_trunc('month', ${as_of}) AS DATE) GROUP BY account_id
),
cov AS (SELECT account_id, count(DISTINCT month) AS months FROM sm GROUP BY account_id),
subs AS (SELECT account_id, count(*) AS n FROM subscriptions GROUP BY account_id),
use90 AS (
    SELECT s.account_id, count(*) AS n
    FROM (SELECT DISTINCT * FROM feature_usage) u JOIN subscriptions s ON s.subscription_id = u.subscription_id
    WHERE u.usage_date BETWEEN ${as_of} - 89 AND ${as_of}
    GROUP BY s.account_id
),
tix AS (
    SELECT account_id, count(*) AS n,
           avg(satisfaction_score) FILTER (WHERE satisfaction_score BETWEEN 1 AND 5) AS sat
    FROM support_tickets GROUP BY account_id
),
ch AS (SELECT account_id, count(*) AS n, max(churn_date) AS last_date FROM churn_events GROUP BY account_id)
SELECT a.account_id, a.industry, a.country, a.signup_date,
       CAST(coalesce(cur.mrr, 0) AS DECIMAL(28, 2)) AS current_mrr,
       CAST(coalesce(cov.months, 0) AS INTEGER) AS months_covered,
       coalesce(subs.n, 0) AS subscriptions,
       coalesce(use90.n, 0) AS usage_rows_90d,
       coalesce(tix.n, 0) AS tickets,
       tix.sat AS avg_satisfaction,
       coalesce(ch.n, 0) AS churn_events,
       ch.last_date AS last_churn_date,
       a.churn_flag
FROM accounts a
LEFT JOIN cur ON cur.account_id = a.account_id
LEFT JOIN cov ON cov.account_id = a.account_id
LEFT JOIN subs ON subs.account_id = a.account_id
LEFT JOIN use90 ON use90.account_id = a.account_id
LEFT JOIN tix ON tix.account_id = a.account_id
LEFT JOIN ch ON ch.account_id = a.account_id
