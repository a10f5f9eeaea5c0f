-- Growth of ending MRR from one year to the next; the window holds one row a year.
SELECT *,
       CAST(ending_mrr AS double) / nullif(CAST(lag(ending_mrr) OVER (ORDER BY year) AS double), 0) - 1 AS growth
FROM mart_mrr_by_year
