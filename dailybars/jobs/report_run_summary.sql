SELECT report_key, timezone('UTC', strptime(regexp_extract(report_key, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S')) AS run_ts, count(*) AS n_rows, count(DISTINCT ISIN) AS n_isins,
       min(Date) AS first_date, max(Date) AS last_date,
       count(*) FILTER (WHERE change_prev_closing_pct IS NULL) AS n_null_change,
       count(*) FILTER (WHERE isinf(change_prev_closing_pct)) AS n_infinite_change
FROM published_reports GROUP BY report_key
