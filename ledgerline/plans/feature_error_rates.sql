-- Errors per use by feature, beta status and month.
WITH u AS (
    SELECT DISTINCT * FROM feature_usage
),
g AS (
    SELECT nullif(lower(trim(feature_name)), '') AS feature, is_beta_feature,
           CAST(date_trunc('month', usage_date) AS DATE) AS month,
           CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS uses,
           CAST(coalesce(sum(error_count), 0) AS BIGINT) AS errors
    FROM u
    WHERE nullif(lower(trim(feature_name)), '') IS NOT NULL AND usage_date IS NOT NULL AND is_beta_feature IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT feature, is_beta_feature, month, uses, errors,
       CASE WHEN uses > 0 THEN CAST(errors AS DOUBLE) / uses END AS error_rate
FROM g
