WITH complete AS (
  SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
  FROM price_bars
  WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
    AND StartPrice IS NOT NULL AND NOT isnan(StartPrice)
    AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice)
    AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
    AND TradedVolume IS NOT NULL
), timed AS (
  SELECT *, TRY_CAST(split_part(Time, ':', 1) AS INTEGER) AS hour,
         TRY_CAST(split_part(Time, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(Time, ':', 2) AS INTEGER) AS minute
  FROM complete
)
SELECT ISIN, Date, hour,
       first(StartPrice ORDER BY minute, StartPrice) AS open,
       last(StartPrice ORDER BY minute, StartPrice) AS close,
       min(MinPrice) AS low, max(MaxPrice) AS high,
       CAST(sum(TradedVolume) AS BIGINT) AS volume, count(*) AS n_bars
FROM timed GROUP BY ISIN, Date, hour
