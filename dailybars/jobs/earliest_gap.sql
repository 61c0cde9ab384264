WITH done AS (SELECT DISTINCT CAST(strptime(trim(source_date), '%Y-%m-%d') AS DATE) AS source_date FROM process_ledger), cal AS (SELECT CAST(d AS DATE) AS source_date FROM generate_series(TIMESTAMP '2025-02-03', TIMESTAMP '2025-03-28', INTERVAL 1 DAY) t(d)),
missing AS (SELECT source_date FROM cal EXCEPT SELECT source_date FROM done)
SELECT min(source_date) AS cutoff, count(*) AS n_missing FROM missing
