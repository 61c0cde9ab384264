WITH complete AS (
  SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
  FROM price_bars
  WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
    AND StartPrice IS NOT NULL AND NOT isnan(StartPrice)
    AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice)
    AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
    AND TradedVolume IS NOT NULL
)
SELECT ISIN, Date, last(Time ORDER BY Time, StartPrice) AS last_time,
       last(StartPrice ORDER BY Time, StartPrice) AS closing_price
FROM complete GROUP BY ISIN, Date
