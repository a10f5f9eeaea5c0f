-- Churn events, accounts, refunds and reactivations per month and reason.
SELECT CAST(date_trunc('month', churn_date) AS DATE) AS month,
       nullif(lower(trim(reason_code)), '') AS reason,
       count(*) AS events,
       count(DISTINCT account_id) AS accounts,
       CAST(coalesce(sum(refund_amount_usd), 0) AS DECIMAL(28, 2)) AS refunds,
       count(*) FILTER (WHERE is_reactivation) AS reactivations
FROM churn_events
WHERE churn_date IS NOT NULL
GROUP BY 1, 2
