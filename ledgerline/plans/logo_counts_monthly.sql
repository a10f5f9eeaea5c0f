-- Active, new, returning and lost accounts per calendar month, by set logic.
WITH act AS (
    SELECT DISTINCT account_id, month FROM ${subscription_months} sm WHERE account_id IS NOT NULL
),
cal AS (SELECT month_start AS month FROM ${month_calendar} c),
firsts AS (SELECT account_id, min(month) AS first_month FROM act GROUP BY account_id)
SELECT cal.month,
       (SELECT count(*) FROM act a WHERE a.month = cal.month) AS active_accounts,
       (SELECT count(*) FROM firsts f WHERE f.first_month = cal.month) AS new_accounts,
       (SELECT count(*) FROM act a JOIN firsts f USING (account_id)
         WHERE a.month = cal.month AND f.first_month < cal.month
           AND NOT EXISTS (SELECT 1 FROM act p WHERE p.account_id = a.account_id
                                                AND p.month = cal.month - INTERVAL 1 MONTH)) AS returning_accounts,
       (SELECT count(*) FROM act p WHERE p.month = cal.month - INTERVAL 1 MONTH
           AND NOT EXISTS (SELECT 1 FROM act a WHERE a.account_id = p.account_id
                                                AND a.month = cal.month)) AS lost_accounts
FROM cal
