WITH consolidated AS (
  SELECT ISIN, Date, report_key, opening_price_eur, closing_price_eur, minimum_price_eur,
         maximum_price_eur, daily_traded_volume, change_prev_closing_pct
  FROM (SELECT *, row_number() OVER (PARTITION BY ISIN, Date ORDER BY strptime(regexp_extract(report_key, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') DESC, report_key DESC) AS rn
        FROM published_reports)
  WHERE rn = 1
)
SELECT * FROM consolidated
