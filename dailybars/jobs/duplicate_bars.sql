SELECT ISIN, Date, Time, StartPrice, TradedVolume, source_key, count(*) AS copies
FROM price_bars
GROUP BY ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time,
         StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades, source_key, ingested_at
HAVING count(*) > 1
