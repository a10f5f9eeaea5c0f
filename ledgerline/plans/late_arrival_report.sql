-- Rows per arrival day and lateness band.
WITH l AS (
    SELECT CAST(ingested_at AS DATE) AS arrival_date,
           CAST(ingested_at AS DATE) - usage_date AS late,
           usage_date
    FROM feature_usage
)
SELECT arrival_date,
       CASE WHEN usage_date IS NULL THEN 'unknown'
            WHEN late < 0 THEN 'negative'
            WHEN late <= 1 THEN 'on_time'
            WHEN late <= 7 THEN 'days_2_7'
            WHEN late <= 30 THEN 'days_8_30'
            ELSE 'days_31_plus' END AS band,
       count(*) AS rows,
       CAST(max(late) AS INTEGER) AS max_days
FROM l GROUP BY 1, 2
