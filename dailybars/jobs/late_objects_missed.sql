WITH fp AS (
  SELECT CAST(try_strptime(trim(source_date), '%Y-%m-%d') AS DATE) AS d,
         min(timezone('UTC', CAST(CASE WHEN length(trim(datetime_of_processing)) = 10
                                       THEN trim(datetime_of_processing) || ' 00:00:00'
                                       ELSE trim(datetime_of_processing) END AS TIMESTAMP))) AS first_processed
  FROM process_ledger GROUP BY 1
),
o AS (SELECT key, last_modified, CASE WHEN regexp_matches(substr(key, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(substr(key, 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM source_objects WHERE size_bytes > 0)
SELECT key, o.d AS source_date, last_modified, first_processed
FROM o JOIN fp ON o.d = fp.d
WHERE first_processed < last_modified
