-- Per feature and month over distinct usage rows.
WITH u AS (SELECT DISTINCT * FROM feature_usage),
f AS (
    SELECT nullif(lower(trim(feature_name)), '') AS feature,
           CAST(date_trunc('month', usage_date) AS DATE) AS month,
           subscription_id, usage_count, usage_duration_secs
    FROM u WHERE usage_date IS NOT NULL
)
SELECT f.feature, f.month,
       count(*) AS usage_rows,
       count(DISTINCT f.subscription_id) AS subscriptions,
       count(DISTINCT s.account_id) AS accounts,
       CAST(sum(f.usage_count) AS BIGINT) AS usage_count,
       CAST(sum(f.usage_duration_secs) AS BIGINT) AS duration_secs
FROM f LEFT JOIN subscriptions s ON s.subscription_id = f.subscription_id
WHERE f.feature IS NOT NULL
GROUP BY f.feature, f.month
