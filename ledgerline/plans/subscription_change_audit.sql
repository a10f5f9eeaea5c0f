-- Per delivery and column: changed versions against the previous version, and new versions.
WITH v AS (
    SELECT DISTINCT *, FALSE AS from_delivery FROM subscriptions
    UNION ALL
    SELECT DISTINCT *, TRUE FROM subscription_updates
),
p AS (
    SELECT v.*, (SELECT max(o.ingested_at) FROM v o WHERE o.subscription_id = v.subscription_id
                                                   AND o.ingested_at < v.ingested_at) AS prev_at
    FROM v
),
pairs AS (
    SELECT c.*, o.account_id AS o_account_id, o.start_date AS o_start_date, o.end_date AS o_end_date,
           o.plan_tier AS o_plan_tier, o.seats AS o_seats, o.mrr_amount AS o_mrr_amount,
           o.arr_amount AS o_arr_amount, o.is_trial AS o_is_trial, o.upgrade_flag AS o_upgrade_flag,
           o.downgrade_flag AS o_downgrade_flag, o.churn_flag AS o_churn_flag,
           o.billing_frequency AS o_billing_frequency, o.auto_renew_flag AS o_auto_renew_flag
    FROM p c LEFT JOIN v o ON o.subscription_id = c.subscription_id AND o.ingested_at = c.prev_at
    WHERE c.from_delivery
),
per AS (
    SELECT ingested_at AS delivery,
           count(*) FILTER (WHERE prev_at IS NULL) AS new_rows,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND account_id IS DISTINCT FROM o_account_id) AS account_id,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND start_date IS DISTINCT FROM o_start_date) AS start_date,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND end_date IS DISTINCT FROM o_end_date) AS end_date,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND plan_tier IS DISTINCT FROM o_plan_tier) AS plan_tier,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND seats IS DISTINCT FROM o_seats) AS seats,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND mrr_amount IS DISTINCT FROM o_mrr_amount) AS mrr_amount,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND arr_amount IS DISTINCT FROM o_arr_amount) AS arr_amount,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND is_trial IS DISTINCT FROM o_is_trial) AS is_trial,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND upgrade_flag IS DISTINCT FROM o_upgrade_flag) AS upgrade_flag,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND downgrade_flag IS DISTINCT FROM o_downgrade_flag) AS downgrade_flag,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND churn_flag IS DISTINCT FROM o_churn_flag) AS churn_flag,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND billing_frequency IS DISTINCT FROM o_billing_frequency) AS billing_frequency,
           count(*) FILTER (WHERE prev_at IS NOT NULL AND auto_renew_flag IS DISTINCT FROM o_auto_renew_flag) AS auto_renew_flag
    FROM pairs GROUP BY ingested_at
)
SELECT delivery, column_name, changed_rows, new_rows
FROM per UNPIVOT (changed_rows FOR column_name IN (account_id, start_date, end_date, plan_tier, seats, mrr_amount,
                   arr_amount, is_trial, upgrade_flag, downgrade_flag, churn_flag, billing_frequency, auto_renew_flag))
