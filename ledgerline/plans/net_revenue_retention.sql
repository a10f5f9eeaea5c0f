-- Twelve-month net and gross revenue retention per calendar month.
WITH acct AS (
    SELECT account_id, month, coalesce(sum(mrr_amount), 0) AS mrr
    FROM ${subscription_months} sm
    WHERE account_id IS NOT NULL
    GROUP BY account_id, month
),
cal AS (SELECT month_start FROM ${month_calendar} c),
pairs AS (
    SELECT cal.month_start AS month, b.account_id, b.mrr AS base, coalesce(c.mrr, 0) AS cur
    FROM cal
    JOIN acct b ON b.month = cal.month_start - INTERVAL 12 MONTH AND b.mrr > 0
    LEFT JOIN acct c ON c.account_id = b.account_id AND c.month = cal.month_start
)
SELECT month,
       count(*) AS base_accounts,
       CAST(sum(base) AS DECIMAL(28, 2)) AS base_mrr,
       CAST(sum(cur) AS DECIMAL(28, 2)) AS current_mrr,
       CAST(sum(greatest(least(base, cur), 0)) AS DECIMAL(28, 2)) AS retained_mrr,
       CAST(sum(cur) AS DOUBLE) / CAST(sum(base) AS DOUBLE) AS nrr,
       CAST(sum(greatest(least(base, cur), 0)) AS DOUBLE) / CAST(sum(base) AS DOUBLE) AS grr
FROM pairs
GROUP BY month
