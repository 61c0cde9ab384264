SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
FROM price_bars
