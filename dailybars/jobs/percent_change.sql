WITH complete AS (
  SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
  FROM price_bars
  WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
    AND StartPrice IS NOT NULL AND NOT isnan(StartPrice)
    AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice)
    AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
    AND TradedVolume IS NOT NULL
), opens AS (
  SELECT ISIN, Date, first(StartPrice ORDER BY Time, StartPrice) AS o
  FROM complete GROUP BY ISIN, Date
), lagged AS (
  SELECT *, lag(o) OVER (PARTITION BY ISIN ORDER BY Date) AS p FROM opens
)
SELECT ISIN, Date,
       CASE WHEN p IS NULL THEN NULL
            WHEN p = 0 THEN (CASE WHEN o > 0 THEN CAST('inf' AS DOUBLE)
                                  WHEN o < 0 THEN CAST('-inf' AS DOUBLE) END)
            ELSE (o - p) / p * 100 END AS change
FROM lagged
