WITH l AS (
  SELECT CAST(try_strptime(trim(source_date), '%Y-%m-%d') AS DATE) AS d,
         timezone('UTC', CAST(CASE WHEN length(trim(datetime_of_processing)) = 10
                                   THEN trim(datetime_of_processing) || ' 00:00:00'
                                   ELSE trim(datetime_of_processing) END AS TIMESTAMP)) AS processed_at
  FROM process_ledger
)
SELECT d AS source_date, min(processed_at) AS first_processed, count(*) AS n_records,
       (epoch(min(processed_at)) - epoch(CAST(d + 1 AS TIMESTAMP))) / 3600.0 AS delay_hours
FROM l WHERE d IS NOT NULL GROUP BY d
