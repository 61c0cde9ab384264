WITH o AS (SELECT *, CASE WHEN regexp_matches(substr(key, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(substr(key, 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM source_objects)
SELECT d AS source_date, count(*) AS n_objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS n_empty,
       count(*) FILTER (WHERE ends_with(key, '_corr.csv')) AS n_corrections,
       count(*) FILTER (WHERE CAST(timezone('UTC', last_modified) AS DATE) > d) AS n_late,
       max(last_modified) AS last_arrival
FROM o WHERE d IS NOT NULL GROUP BY d
