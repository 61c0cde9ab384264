WITH r AS (SELECT *, strptime(regexp_extract(report_key, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') AS ts FROM published_reports),
g AS (
  SELECT ISIN, Date, count(*) AS runs,
         count(DISTINCT (opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur,
                         daily_traded_volume, change_prev_closing_pct)) AS n_versions,
         arg_min(report_key, (ts, report_key)) AS first_key, arg_max(report_key, (ts, report_key)) AS last_key,
         arg_min(opening_price_eur, (ts, report_key)) AS first_open,
         arg_max(opening_price_eur, (ts, report_key)) AS last_open,
         count(DISTINCT opening_price_eur) AS n_distinct_open
  FROM r GROUP BY ISIN, Date
)
SELECT ISIN, Date, first_key, last_key, first_open, last_open, n_distinct_open
FROM g WHERE runs >= 2 AND n_versions > 1
