-- Movements summed over each calendar year, and the MRR at its end.
SELECT year(month) AS year,
       CAST(sum(new_mrr) AS decimal(28, 2)) AS new_mrr,
       CAST(sum(churned_mrr) AS decimal(28, 2)) AS churned_mrr,
       max_by(ending_mrr, month) AS ending_mrr
FROM mart_mrr_over_time
GROUP BY year(month)
