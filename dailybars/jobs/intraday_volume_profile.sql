WITH complete AS (
  SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
  FROM price_bars
  WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
    AND StartPrice IS NOT NULL AND NOT isnan(StartPrice)
    AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice)
    AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
    AND TradedVolume IS NOT NULL
), bins AS (
  SELECT ISIN, Date, lpad(split_part(Time, ':', 1), 2, '0') || CASE WHEN CAST(split_part(Time, ':', 2) AS INTEGER) < 30 THEN ':00' ELSE ':30' END AS half_hour,
         sum(TradedVolume) AS v
  FROM complete GROUP BY ALL
), totals AS (
  SELECT ISIN, Date, sum(v) AS total FROM bins GROUP BY ALL HAVING sum(v) > 0
), counted AS (
  SELECT ISIN, count(*) AS n_days FROM totals GROUP BY ISIN
)
SELECT ISIN, half_hour, any_value(n_days) AS n_days, sum(v / total) / any_value(n_days) AS avg_share
FROM bins JOIN totals USING (ISIN, Date) JOIN counted USING (ISIN) GROUP BY ISIN, half_hour
