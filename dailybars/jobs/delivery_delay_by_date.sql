WITH o AS (
  SELECT key, last_modified,
         CASE WHEN regexp_matches(substr(key, 1, 10), '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(try_strptime(substr(key, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         regexp_extract(key, '_H(\d{2})_', 1) AS h
  FROM source_objects WHERE size_bytes > 0 AND ends_with(key, '.csv')
),
t AS (
  SELECT d, CAST(floor(epoch(last_modified)) AS BIGINT) - (CAST(epoch(CAST(d AS TIMESTAMP)) AS BIGINT) + (CAST(h AS INTEGER) + 1) * 3600) AS delay
  FROM o WHERE d IS NOT NULL AND h <> ''
)
SELECT d AS source_date, count(*) AS n_objects, avg(delay) / 60.0 AS avg_delay_minutes,
       max(delay) / 60.0 AS max_delay_minutes, count(*) FILTER (WHERE delay > 3600) AS n_over_hour
FROM t GROUP BY d
