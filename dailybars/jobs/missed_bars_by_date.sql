WITH fp AS (
  SELECT CAST(try_strptime(trim(source_date), '%Y-%m-%d') AS DATE) AS d,
         max(timezone('UTC', CAST(CASE WHEN length(trim(datetime_of_processing)) = 10
                                       THEN trim(datetime_of_processing) || ' 00:00:00'
                                       ELSE trim(datetime_of_processing) END AS TIMESTAMP))) AS last_processed
  FROM process_ledger GROUP BY 1
),
b AS (
  SELECT CASE WHEN regexp_matches(substr(source_key, 1, 10), '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(try_strptime(substr(source_key, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         ingested_at, TradedVolume, ISIN
  FROM price_bars
)
SELECT b.d AS source_date, last_processed, count(*) AS n_rows,
       count(*) FILTER (WHERE ingested_at > last_processed) AS n_missed_rows,
       CAST(sum(TradedVolume) FILTER (WHERE ingested_at > last_processed) AS BIGINT) AS missed_volume,
       count(DISTINCT ISIN) FILTER (WHERE ingested_at > last_processed) AS n_isins_missed
FROM b JOIN fp ON b.d = fp.d
GROUP BY b.d, last_processed
HAVING count(*) FILTER (WHERE ingested_at > last_processed) > 0
