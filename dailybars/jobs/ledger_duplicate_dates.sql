SELECT trim(source_date) AS source_date, count(*) AS n_records,
       min(trim(datetime_of_processing)) AS first_processed, max(trim(datetime_of_processing)) AS last_processed
FROM process_ledger GROUP BY trim(source_date) HAVING count(*) > 1
