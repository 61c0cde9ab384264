WITH l AS (
  SELECT CAST(strptime(trim(source_date), '%Y-%m-%d') AS DATE) AS d, datetime_of_processing FROM process_ledger
)
SELECT d AS source_date, d - 1 AS prev_day, CAST(d - DATE '2025-02-03' AS INTEGER) AS day_offset,
       strftime(d, '%Y-%m-%d') AS iso,
       CAST(try_strptime(substr(trim(datetime_of_processing), 1, 10), '%Y-%m-%d') AS DATE) AS processed_on
FROM l
