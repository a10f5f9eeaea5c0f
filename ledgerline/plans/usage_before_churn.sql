-- Account usage in the 90 days before each churn and the 90 days before those.
WITH u AS (
    SELECT s.account_id, x.usage_date, coalesce(x.usage_count, 0) AS n
    FROM (SELECT DISTINCT * FROM feature_usage) x
    JOIN subscriptions s ON s.subscription_id = x.subscription_id
    WHERE s.account_id IS NOT NULL AND x.usage_date IS NOT NULL AND x.subscription_id IS NOT NULL
),
e AS (
    SELECT churn_event_id, account_id, churn_date FROM churn_events
    WHERE account_id IS NOT NULL AND churn_date IS NOT NULL
),
g AS (
    SELECT e.churn_event_id, e.account_id, e.churn_date,
           CAST(coalesce(sum(u.n) FILTER (WHERE u.usage_date BETWEEN e.churn_date - 90 AND e.churn_date - 1), 0) AS BIGINT) AS recent_usage,
           CAST(coalesce(sum(u.n) FILTER (WHERE u.usage_date BETWEEN e.churn_date - 180 AND e.churn_date - 91), 0) AS BIGINT) AS prior_usage
    FROM e LEFT JOIN u ON u.account_id = e.account_id
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN prior_usage <> 0 THEN CAST(recent_usage AS DOUBLE) / prior_usage END AS change_ratio
FROM g
