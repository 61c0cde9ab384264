WITH cal AS (SELECT CAST(d AS DATE) AS source_date FROM generate_series(TIMESTAMP '2025-02-03', TIMESTAMP '2025-03-28', INTERVAL 1 DAY) t(d)),
files AS (SELECT DISTINCT substr(key, 1, 10) AS day FROM source_objects WHERE size_bytes > 0 AND ends_with(key, '.csv')),
empties AS (SELECT substr(key, 1, 10) AS day, count(*) AS n FROM source_objects WHERE size_bytes = 0 GROUP BY 1)
SELECT source_date, dayofweek(source_date) IN (0, 6) AS is_weekend, CAST(coalesce(n, 0) AS BIGINT) AS n_empty_objects
FROM cal LEFT JOIN empties ON empties.day = strftime(source_date, '%Y-%m-%d')
WHERE strftime(source_date, '%Y-%m-%d') NOT IN (SELECT day FROM files)
