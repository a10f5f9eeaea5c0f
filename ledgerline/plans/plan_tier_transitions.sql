-- Consecutive subscription pairs per account and the tiers they move between.
WITH ordered AS (
    SELECT account_id, nullif(lower(trim(plan_tier)), '') AS tier,
           lag(nullif(lower(trim(plan_tier)), '')) OVER (PARTITION BY account_id ORDER BY start_date, subscription_id) AS prev_tier,
           row_number() OVER (PARTITION BY account_id ORDER BY start_date, subscription_id) AS pos
    FROM subscriptions
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
)
SELECT prev_tier AS from_tier, tier AS to_tier, count(*) AS transitions, count(DISTINCT account_id) AS accounts
FROM ordered WHERE pos > 1
GROUP BY 1, 2
