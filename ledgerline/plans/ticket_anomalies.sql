-- Tickets breaking time and score rules, one row per rule broken.
SELECT ticket_id, 'missing_submitted' AS issue FROM support_tickets WHERE submitted_at IS NULL
UNION ALL
SELECT ticket_id, 'closed_before_submitted' FROM support_tickets WHERE closed_at < submitted_at
UNION ALL
SELECT ticket_id, 'resolution_mismatch' FROM support_tickets
WHERE abs((epoch_us(closed_at) - epoch_us(submitted_at)) / 3600000000.0 - CAST(resolution_time_hours AS DOUBLE)) > 1
UNION ALL
SELECT ticket_id, 'score_out_of_range' FROM support_tickets WHERE satisfaction_score NOT BETWEEN 1 AND 5
UNION ALL
SELECT ticket_id, 'open_with_resolution' FROM support_tickets WHERE closed_at IS NULL AND resolution_time_hours IS NOT NULL
