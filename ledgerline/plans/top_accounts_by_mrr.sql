-- The k largest accounts by MRR per month.
WITH acct AS (
    SELECT account_id, month, sum(mrr_amount) AS mrr
    FROM ${subscription_months} sm
    WHERE account_id IS NOT NULL
    GROUP BY account_id, month
),
ranked AS (
    SELECT month, account_id, mrr,
           row_number() OVER (PARTITION BY month ORDER BY mrr DESC, account_id ASC) AS rnk
    FROM acct WHERE mrr IS NOT NULL
)
SELECT r.month, CAST(r.rnk AS INTEGER) AS rank, r.account_id, a.account_name, CAST(r.mrr AS DECIMAL(28, 2)) AS mrr
FROM ranked r LEFT JOIN accounts a ON a.account_id = r.account_id
WHERE r.rnk <= ${k}
