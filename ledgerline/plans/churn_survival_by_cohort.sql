-- Kaplan-Meier survival of first paying spells per cohort month.
WITH firsts AS (
    SELECT spell_start AS cohort_month, months AS tenure, NOT open AS churned
    FROM ${paying_spells} sp WHERE spell_no = 1
),
ages AS (
    SELECT cohort_month, CAST(t.a AS INTEGER) AS age_months
    FROM (SELECT cohort_month, max(tenure) AS longest FROM firsts GROUP BY cohort_month) c,
         range(1, c.longest + 1) AS t(a)
),
counts AS (
    SELECT g.cohort_month, g.age_months,
           (SELECT count(*) FROM firsts f WHERE f.cohort_month = g.cohort_month AND f.tenure >= g.age_months) AS at_risk,
           (SELECT count(*) FROM firsts f WHERE f.cohort_month = g.cohort_month AND f.tenure = g.age_months AND f.churned) AS churned
    FROM ages g
)
SELECT cohort_month, age_months, at_risk, churned,
       product(1.0 - CAST(churned AS DOUBLE) / at_risk) OVER (PARTITION BY cohort_month ORDER BY age_months) AS survival
FROM counts
