-- Active accounts and MRR per signup cohort and month.
WITH cohorts AS (
    SELECT account_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
    FROM accounts WHERE signup_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_accounts FROM cohorts GROUP BY cohort_month),
acct AS (
    SELECT account_id, month, sum(mrr_amount) AS mrr
    FROM ${subscription_months} sm GROUP BY account_id, month
)
SELECT c.cohort_month, a.month,
       CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS age_months,
       max(s.cohort_accounts) AS cohort_accounts,
       count(*) AS active_accounts,
       CAST(sum(a.mrr) AS DECIMAL(28, 2)) AS mrr
FROM acct a
JOIN cohorts c ON c.account_id = a.account_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.month
