-- Tickets opened, closed and open at the end of each day up to the through date.
WITH t AS (
    SELECT submitted_at, closed_at FROM support_tickets WHERE submitted_at IS NOT NULL
),
days AS (
    SELECT CAST(g.d AS DATE) AS day
    FROM generate_series(CAST((SELECT min(CAST(submitted_at AS DATE)) FROM t) AS TIMESTAMP),
                         CAST(${through} AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
)
SELECT day,
       (SELECT count(*) FROM t WHERE CAST(submitted_at AS DATE) = day) AS opened,
       (SELECT count(*) FROM t WHERE CAST(closed_at AS DATE) = day) AS closed,
       (SELECT count(*) FROM t
         WHERE submitted_at < CAST(day + 1 AS TIMESTAMP)
           AND (closed_at IS NULL OR closed_at >= CAST(day + 1 AS TIMESTAMP))) AS open_at_end
FROM days
