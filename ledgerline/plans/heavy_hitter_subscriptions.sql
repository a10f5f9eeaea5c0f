-- Subscriptions with at least a phi share of all usage rows.
SELECT subscription_id, count(*) AS approx_rows
FROM feature_usage
GROUP BY subscription_id
HAVING count(*) >= ${phi} * (SELECT count(*) FROM feature_usage)
