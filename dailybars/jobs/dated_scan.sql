SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades, source_key, ingested_at FROM price_bars
WHERE substr(source_key, 1, 10) IN ('2025-03-08', '2025-03-09', '2025-03-10', '2025-03-11', '2025-03-12',
                                    '2025-03-13', '2025-03-14', '2025-03-15', '2025-03-16', '2025-03-17')
