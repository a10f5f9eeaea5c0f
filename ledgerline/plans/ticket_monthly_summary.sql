-- Support workload and quality per month and priority.
SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month,
       nullif(lower(trim(priority)), '') AS priority,
       count(*) AS tickets,
       count(closed_at) AS closed,
       count(*) FILTER (WHERE escalation_flag) AS escalated,
       avg(satisfaction_score) FILTER (WHERE satisfaction_score BETWEEN 1 AND 5) AS avg_satisfaction,
       avg(first_response_time_minutes) AS avg_first_response_min,
       avg((epoch_us(closed_at) - epoch_us(submitted_at)) / 3600000000.0) FILTER (WHERE closed_at >= submitted_at) AS avg_resolution_hours
FROM support_tickets
WHERE submitted_at IS NOT NULL
GROUP BY 1, 2
