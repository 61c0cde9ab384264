WITH corr AS (
  SELECT DISTINCT left(source_key, length(source_key) - 9) || '.csv' AS original_key, ISIN, Date, Time
  FROM price_bars WHERE ends_with(source_key, '_corr.csv')
),
corrected AS (
  SELECT DISTINCT * FROM price_bars b
  WHERE NOT EXISTS (SELECT 1 FROM corr c WHERE c.original_key = b.source_key AND c.ISIN = b.ISIN
                    AND c.Date = b.Date AND c.Time = b.Time)
),
d_complete AS (
  SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
  FROM price_bars
  WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
    AND StartPrice IS NOT NULL AND NOT isnan(StartPrice)
    AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice)
    AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
    AND TradedVolume IS NOT NULL
), d_daily AS (
  SELECT ISIN, Date,
         first(StartPrice ORDER BY Time, StartPrice) AS o,
         last(StartPrice ORDER BY Time, StartPrice) AS c,
         min(MinPrice) AS l, max(MaxPrice) AS h, CAST(sum(TradedVolume) AS BIGINT) AS v
  FROM d_complete GROUP BY ISIN, Date
), d_lagged AS (
  SELECT *, lag(o) OVER (PARTITION BY ISIN ORDER BY Date) AS p FROM d_daily
), d_report AS (
  SELECT ISIN, Date,
         round_even(o * 100, 0) / 100 AS opening_price_eur,
         round_even(c * 100, 0) / 100 AS closing_price_eur,
         round_even(l * 100, 0) / 100 AS minimum_price_eur,
         round_even(h * 100, 0) / 100 AS maximum_price_eur,
         v AS daily_traded_volume,
         round_even((CASE WHEN p IS NULL THEN NULL
                          WHEN p = 0 THEN (CASE WHEN o > 0 THEN CAST('inf' AS DOUBLE)
                                                WHEN o < 0 THEN CAST('-inf' AS DOUBLE) END)
                          ELSE (o - p) / p * 100 END) * 100, 0) / 100 AS "change_prev_closing_%"
  FROM d_lagged
),
c_complete AS (
  SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
  FROM corrected
  WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
    AND StartPrice IS NOT NULL AND NOT isnan(StartPrice)
    AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice)
    AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
    AND TradedVolume IS NOT NULL
), c_daily AS (
  SELECT ISIN, Date,
         first(StartPrice ORDER BY Time, StartPrice) AS o,
         last(StartPrice ORDER BY Time, StartPrice) AS c,
         min(MinPrice) AS l, max(MaxPrice) AS h, CAST(sum(TradedVolume) AS BIGINT) AS v
  FROM c_complete GROUP BY ISIN, Date
), c_lagged AS (
  SELECT *, lag(o) OVER (PARTITION BY ISIN ORDER BY Date) AS p FROM c_daily
), c_report AS (
  SELECT ISIN, Date,
         round_even(o * 100, 0) / 100 AS opening_price_eur,
         round_even(c * 100, 0) / 100 AS closing_price_eur,
         round_even(l * 100, 0) / 100 AS minimum_price_eur,
         round_even(h * 100, 0) / 100 AS maximum_price_eur,
         v AS daily_traded_volume,
         round_even((CASE WHEN p IS NULL THEN NULL
                          WHEN p = 0 THEN (CASE WHEN o > 0 THEN CAST('inf' AS DOUBLE)
                                                WHEN o < 0 THEN CAST('-inf' AS DOUBLE) END)
                          ELSE (o - p) / p * 100 END) * 100, 0) / 100 AS "change_prev_closing_%"
  FROM c_lagged
),
b AS (SELECT * FROM d_report WHERE Date >= '2025-02-04'),
a AS (SELECT * FROM c_report WHERE Date >= '2025-02-04')
SELECT coalesce(b.ISIN, a.ISIN) AS ISIN, coalesce(b.Date, a.Date) AS Date,
       b.opening_price_eur AS open_delivered, a.opening_price_eur AS open_corrected,
       b.closing_price_eur AS close_delivered, a.closing_price_eur AS close_corrected,
       b.daily_traded_volume AS volume_delivered, a.daily_traded_volume AS volume_corrected
FROM b FULL OUTER JOIN a ON b.ISIN = a.ISIN AND b.Date = a.Date
WHERE b.opening_price_eur IS DISTINCT FROM a.opening_price_eur
   OR b.closing_price_eur IS DISTINCT FROM a.closing_price_eur
   OR b.minimum_price_eur IS DISTINCT FROM a.minimum_price_eur
   OR b.maximum_price_eur IS DISTINCT FROM a.maximum_price_eur
   OR b.daily_traded_volume IS DISTINCT FROM a.daily_traded_volume
   OR b."change_prev_closing_%" IS DISTINCT FROM a."change_prev_closing_%"
