-- Average daily active subscriptions over monthly active subscriptions.
WITH active AS (
    SELECT DISTINCT subscription_id, usage_date FROM feature_usage
    WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL
),
daily AS (SELECT usage_date, count(*) AS dau FROM active GROUP BY usage_date),
monthly AS (
    SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month, count(DISTINCT subscription_id) AS mau
    FROM active GROUP BY 1
)
SELECT m.month, m.mau,
       sum(d.dau) / day(last_day(m.month)) AS avg_dau,
       sum(d.dau) / day(last_day(m.month)) / m.mau AS stickiness
FROM monthly m JOIN daily d ON CAST(date_trunc('month', d.usage_date) AS DATE) = m.month
GROUP BY m.month, m.mau
