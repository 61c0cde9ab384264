SELECT ISIN, Date, Time, source_key, ingested_at,
       list_filter([CASE WHEN ISIN IS NULL THEN 'ISIN' END, CASE WHEN Mnemonic IS NULL THEN 'Mnemonic' END,
                    CASE WHEN Date IS NULL THEN 'Date' END, CASE WHEN Time IS NULL THEN 'Time' END,
                    CASE WHEN StartPrice IS NULL OR isnan(StartPrice) THEN 'StartPrice' END,
                    CASE WHEN EndPrice IS NULL OR isnan(EndPrice) THEN 'EndPrice' END,
                    CASE WHEN MinPrice IS NULL OR isnan(MinPrice) THEN 'MinPrice' END,
                    CASE WHEN MaxPrice IS NULL OR isnan(MaxPrice) THEN 'MaxPrice' END,
                    CASE WHEN TradedVolume IS NULL THEN 'TradedVolume' END], lambda x: x IS NOT NULL) AS missing
FROM price_bars
WHERE (ISIN IS NULL OR Mnemonic IS NULL OR Date IS NULL OR Time IS NULL
        OR StartPrice IS NULL OR isnan(StartPrice) OR EndPrice IS NULL OR isnan(EndPrice)
        OR MinPrice IS NULL OR isnan(MinPrice) OR MaxPrice IS NULL OR isnan(MaxPrice) OR TradedVolume IS NULL)
