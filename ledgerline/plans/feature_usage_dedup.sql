-- Distinct feature usage rows with their number of copies.
SELECT usage_id, subscription_id, usage_date, feature_name, usage_count, usage_duration_secs,
       error_count, is_beta_feature, ingested_at, count(*) AS copies
FROM feature_usage
GROUP BY ALL
