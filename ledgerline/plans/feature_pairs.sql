-- Pairs of features in the same subscription-day basket.
WITH b AS (
    SELECT DISTINCT subscription_id, usage_date, nullif(lower(trim(feature_name)), '') AS feature
    FROM feature_usage
    WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL
      AND nullif(lower(trim(feature_name)), '') IS NOT NULL
)
SELECT x.feature AS feature_a, y.feature AS feature_b,
       count(*) AS baskets, count(DISTINCT x.subscription_id) AS subscriptions
FROM b x JOIN b y
  ON x.subscription_id = y.subscription_id AND x.usage_date = y.usage_date AND x.feature < y.feature
GROUP BY 1, 2
