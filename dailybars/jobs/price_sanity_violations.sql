WITH checked AS (
  SELECT ISIN, Date, Time, source_key,
         CASE WHEN StartPrice <= 0 OR EndPrice <= 0 OR MinPrice <= 0 OR MaxPrice <= 0 THEN 'non_positive'
              WHEN MinPrice > MaxPrice THEN 'low_above_high'
              WHEN StartPrice < MinPrice OR StartPrice > MaxPrice OR EndPrice < MinPrice OR EndPrice > MaxPrice
                THEN 'outside_range' END AS reason
  FROM price_bars
  WHERE StartPrice IS NOT NULL AND NOT isnan(StartPrice) AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice) AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
)
SELECT * FROM checked WHERE reason IS NOT NULL
