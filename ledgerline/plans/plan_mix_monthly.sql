-- Subscriptions and MRR by normalised plan tier, billing frequency and month.
SELECT nullif(lower(trim(plan_tier)), '') AS plan_tier,
       nullif(lower(trim(billing_frequency)), '') AS billing_frequency,
       month,
       count(*) AS active_subscriptions,
       count(*) FILTER (WHERE is_new_mrr_month) AS new_subscriptions,
       count(*) FILTER (WHERE is_churned_mrr_month) AS ended_subscriptions,
       CAST(sum(mrr_amount) AS DECIMAL(28, 2)) AS mrr
FROM ${subscription_months} sm
GROUP BY 1, 2, 3
