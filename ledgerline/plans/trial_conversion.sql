-- Trial-first accounts and how many later paid, per month of the trial.
WITH ranked AS (
    SELECT account_id, start_date, is_trial,
           row_number() OVER (PARTITION BY account_id ORDER BY start_date, subscription_id) AS pos
    FROM subscriptions
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
),
trials AS (SELECT account_id, start_date FROM ranked WHERE pos = 1 AND is_trial)
SELECT CAST(date_trunc('month', t.start_date) AS DATE) AS trial_month,
       count(*) AS trial_accounts,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM subscriptions s
           WHERE s.account_id = t.account_id AND s.is_trial = FALSE AND s.mrr_amount > 0
             AND s.start_date >= t.start_date)) AS converted_accounts,
       CAST(count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM subscriptions s
           WHERE s.account_id = t.account_id AND s.is_trial = FALSE AND s.mrr_amount > 0
             AND s.start_date >= t.start_date)) AS DOUBLE) / count(*) AS conversion_rate
FROM trials t
GROUP BY 1
