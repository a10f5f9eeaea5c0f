-- Earliest start and latest end date (as_of when nothing has ended).
SELECT min(start_date) AS min_date, coalesce(max(end_date), ${as_of}) AS max_date FROM ${subs} base
