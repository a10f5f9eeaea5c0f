-- First-response target breaches per month and priority, with the targets as an inline table.
WITH targets(priority, target) AS (
    VALUES ('high', 240), ('low', 1440), ('medium', 480), ('urgent', 60)
),
t AS (
    SELECT CAST(date_trunc('month', CAST(submitted_at AS DATE)) AS DATE) AS month,
           nullif(lower(trim(priority)), '') AS priority,
           first_response_time_minutes AS response
    FROM support_tickets
    WHERE submitted_at IS NOT NULL
)
SELECT t.month, t.priority, CAST(max(g.target) AS INTEGER) AS target_minutes,
       count(*) AS tickets,
       count(*) FILTER (WHERE t.response IS NOT NULL AND g.target IS NOT NULL) AS measured,
       count(*) FILTER (WHERE t.response > g.target) AS breaches,
       CASE WHEN count(*) FILTER (WHERE t.response IS NOT NULL AND g.target IS NOT NULL) > 0
            THEN CAST(count(*) FILTER (WHERE t.response > g.target) AS DOUBLE)
                 / count(*) FILTER (WHERE t.response IS NOT NULL AND g.target IS NOT NULL) END AS breach_rate,
       CAST(max(t.response) AS INTEGER) AS worst_response_minutes
FROM t LEFT JOIN targets g ON g.priority = t.priority
GROUP BY t.month, t.priority
