-- Accounts with sign-up attributes renamed as initial values.
SELECT account_id, account_name, industry, country, signup_date, referral_source,
       plan_tier AS initial_plan_tier, seats AS initial_seats,
       is_trial AS initial_is_trial, churn_flag AS ever_churned
FROM accounts
