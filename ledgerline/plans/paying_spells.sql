-- Runs of consecutive covered months per account: a run starts where the
-- previous month is not covered.
WITH act AS (
    SELECT DISTINCT account_id, month FROM ${subscription_months} sm WHERE account_id IS NOT NULL
),
starts AS (
    SELECT a.account_id, a.month AS spell_start FROM act a
    WHERE NOT EXISTS (SELECT 1 FROM act p WHERE p.account_id = a.account_id
                                            AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE))
),
ends AS (
    SELECT a.account_id, a.month AS spell_end FROM act a
    WHERE NOT EXISTS (SELECT 1 FROM act n WHERE n.account_id = a.account_id
                                            AND n.month = CAST(a.month + INTERVAL 1 MONTH AS DATE))
),
spells AS (
    SELECT s.account_id, s.spell_start,
           (SELECT min(e.spell_end) FROM ends e WHERE e.account_id = s.account_id AND e.spell_end >= s.spell_start) AS spell_end
    FROM starts s
)
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY spell_start) AS INTEGER) AS spell_no,
       spell_start, spell_end,
       CAST(datediff('month', spell_start, spell_end) + 1 AS INTEGER) AS months,
       spell_end = (SELECT max(month_start) FROM ${month_calendar} c) AS open
FROM spells
