-- Account revenue waterfall: each account and calendar month covered now or a month ago.
WITH acct AS (
    SELECT account_id, month, coalesce(sum(mrr_amount), 0) AS mrr
    FROM ${subscription_months} sm
    WHERE account_id IS NOT NULL
    GROUP BY account_id, month
),
firsts AS (SELECT account_id, min(month) AS first_month FROM acct GROUP BY account_id),
cal AS (SELECT month_start AS month FROM ${month_calendar} c),
keys AS (
    SELECT account_id, month FROM acct
    UNION
    SELECT a.account_id, CAST(a.month + INTERVAL 1 MONTH AS DATE) FROM acct a
    WHERE CAST(a.month + INTERVAL 1 MONTH AS DATE) IN (SELECT month FROM cal)
),
joined AS (
    SELECT k.account_id, k.month,
           cur.account_id IS NOT NULL AS covered,
           prv.account_id IS NOT NULL AS covered_before,
           coalesce(cur.mrr, 0) AS mrr,
           coalesce(prv.mrr, 0) AS prev_mrr,
           f.first_month
    FROM keys k
    LEFT JOIN acct cur ON cur.account_id = k.account_id AND cur.month = k.month
    LEFT JOIN acct prv ON prv.account_id = k.account_id AND prv.month = CAST(k.month - INTERVAL 1 MONTH AS DATE)
    JOIN firsts f ON f.account_id = k.account_id
)
SELECT account_id, month,
       CAST(mrr AS DECIMAL(28, 2)) AS mrr,
       CAST(prev_mrr AS DECIMAL(28, 2)) AS prev_mrr,
       CAST(mrr - prev_mrr AS DECIMAL(28, 2)) AS change,
       CASE WHEN covered AND month = first_month THEN 'new'
            WHEN covered AND NOT covered_before THEN 'reactivation'
            WHEN NOT covered THEN 'churn'
            WHEN mrr > prev_mrr THEN 'expansion'
            WHEN mrr < prev_mrr THEN 'contraction'
            ELSE 'flat' END AS movement
FROM joined
