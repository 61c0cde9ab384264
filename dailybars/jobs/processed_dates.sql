SELECT DISTINCT CAST(strptime(trim(source_date), '%Y-%m-%d') AS DATE) AS source_date FROM process_ledger
