WITH corr AS (
  SELECT DISTINCT left(source_key, length(source_key) - 9) || '.csv' AS original_key, ISIN, Date, Time
  FROM price_bars WHERE ends_with(source_key, '_corr.csv')
),
kept AS (
  SELECT * FROM price_bars b
  WHERE NOT EXISTS (SELECT 1 FROM corr c WHERE c.original_key = b.source_key AND c.ISIN = b.ISIN
                    AND c.Date = b.Date AND c.Time = b.Time)
)
SELECT DISTINCT * FROM kept
