WITH consolidated AS (
  SELECT ISIN, Date, report_key, opening_price_eur, closing_price_eur, minimum_price_eur,
         maximum_price_eur, daily_traded_volume, change_prev_closing_pct
  FROM (SELECT *, row_number() OVER (PARTITION BY ISIN, Date ORDER BY strptime(regexp_extract(report_key, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') DESC, report_key DESC) AS rn
        FROM published_reports)
  WHERE rn = 1
),
l AS (SELECT *, opening_price_eur AS o, lag(opening_price_eur) OVER (PARTITION BY ISIN ORDER BY Date) AS p FROM consolidated),
e AS (
  SELECT ISIN, Date, change_prev_closing_pct AS reported,
         round_even((CASE WHEN p IS NULL THEN NULL
                          WHEN p = 0 THEN (CASE WHEN o > 0 THEN CAST('inf' AS DOUBLE)
                                                WHEN o < 0 THEN CAST('-inf' AS DOUBLE) END)
                          ELSE (o - p) / p * 100 END) * 100, 0) / 100 AS expected
  FROM l
)
SELECT * FROM e
WHERE CASE WHEN reported IS NULL AND expected IS NULL THEN false
           WHEN reported IS NULL OR expected IS NULL THEN true
           WHEN isinf(reported) OR isinf(expected) THEN reported <> expected
           ELSE abs(reported - expected) > 0.011 END
