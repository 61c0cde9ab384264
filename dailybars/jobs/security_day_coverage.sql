WITH complete AS (
  SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
  FROM price_bars
  WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
    AND StartPrice IS NOT NULL AND NOT isnan(StartPrice)
    AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice)
    AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
    AND TradedVolume IS NOT NULL
), days AS (SELECT DISTINCT ISIN, Date FROM complete),
market AS (SELECT Date, row_number() OVER (ORDER BY Date) AS pos FROM (SELECT DISTINCT Date FROM days)),
per AS (SELECT ISIN, min(Date) AS first_date, max(Date) AS last_date, count(*) AS n_days FROM days GROUP BY ISIN)
SELECT per.ISIN, first_date, last_date, n_days, CAST(m2.pos - m1.pos + 1 - n_days AS BIGINT) AS n_missed
FROM per JOIN market m1 ON m1.Date = per.first_date JOIN market m2 ON m2.Date = per.last_date
