-- Trailing 28-day usage and active days per subscription and active day (self-join form).
WITH daily AS (
    SELECT subscription_id, usage_date, sum(coalesce(usage_count, 0)) AS usage
    FROM (SELECT DISTINCT * FROM feature_usage) u
    WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.subscription_id, d.usage_date,
       CAST(sum(p.usage) AS BIGINT) AS usage_28d,
       CAST(count(*) AS INTEGER) AS active_days_28d
FROM daily d
JOIN daily p ON p.subscription_id = d.subscription_id
            AND p.usage_date BETWEEN d.usage_date - 27 AND d.usage_date
GROUP BY 1, 2
