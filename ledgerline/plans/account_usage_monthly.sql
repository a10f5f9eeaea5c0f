-- Distinct usage rows per account (through subscriptions) and month.
WITH u AS (SELECT DISTINCT * FROM feature_usage)
SELECT s.account_id,
       CAST(date_trunc('month', u.usage_date) AS DATE) AS month,
       count(*) AS usage_rows,
       count(DISTINCT nullif(lower(trim(u.feature_name)), '')) AS features,
       CAST(sum(u.usage_count) AS BIGINT) AS usage_count,
       CAST(sum(u.usage_duration_secs) AS BIGINT) AS duration_secs,
       CAST(sum(u.error_count) AS BIGINT) AS errors
FROM u JOIN subscriptions s ON s.subscription_id = u.subscription_id
WHERE s.account_id IS NOT NULL AND u.usage_date IS NOT NULL
GROUP BY 1, 2
