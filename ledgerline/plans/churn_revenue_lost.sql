-- The account's MRR in the month before each churn, plus the refund.
WITH acct AS (
    SELECT account_id, month, CAST(sum(mrr_amount) AS DECIMAL(28, 2)) AS mrr
    FROM ${subscription_months} sm GROUP BY account_id, month
)
SELECT e.churn_event_id, e.account_id, e.churn_date, a.mrr AS prior_mrr,
       e.refund_amount_usd AS refund,
       CAST(a.mrr + e.refund_amount_usd AS DECIMAL(28, 2)) AS net_loss
FROM churn_events e
LEFT JOIN acct a
  ON a.account_id = e.account_id
 AND a.month = CAST(date_trunc('month', e.churn_date) - INTERVAL 1 MONTH AS DATE)
