-- Tickets per account and month beside the account's MRR that month.
WITH acct AS (
    SELECT account_id, month, CAST(sum(mrr_amount) AS DECIMAL(28, 2)) AS mrr
    FROM ${subscription_months} sm GROUP BY account_id, month
),
t AS (
    SELECT account_id, CAST(date_trunc('month', submitted_at) AS DATE) AS month,
           count(*) AS tickets,
           count(*) FILTER (WHERE escalation_flag) AS escalated,
           avg(satisfaction_score) FILTER (WHERE satisfaction_score BETWEEN 1 AND 5) AS avg_satisfaction
    FROM support_tickets
    WHERE account_id IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT t.account_id, t.month, t.tickets, t.escalated, t.avg_satisfaction, a.mrr
FROM t LEFT JOIN acct a ON a.account_id = t.account_id AND a.month = t.month
