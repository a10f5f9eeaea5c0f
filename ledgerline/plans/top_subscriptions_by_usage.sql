-- The k most used subscriptions per month.
WITH m AS (
    SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month, subscription_id,
           CAST(sum(coalesce(usage_count, 0)) AS BIGINT) AS usage
    FROM (SELECT DISTINCT * FROM feature_usage) u
    WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY 1, 2
),
r AS (
    SELECT month, subscription_id, usage,
           row_number() OVER (PARTITION BY month ORDER BY usage DESC, subscription_id) AS rnk
    FROM m
)
SELECT month, CAST(rnk AS INTEGER) AS rank, subscription_id, usage FROM r WHERE rnk <= ${k}
