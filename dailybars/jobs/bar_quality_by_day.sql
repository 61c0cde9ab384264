WITH g AS (SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades, source_key, ingested_at, count(*) AS n FROM price_bars GROUP BY ALL)
SELECT Date, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE (ISIN IS NULL OR Mnemonic IS NULL OR Date IS NULL OR Time IS NULL
        OR StartPrice IS NULL OR isnan(StartPrice) OR EndPrice IS NULL OR isnan(EndPrice)
        OR MinPrice IS NULL OR isnan(MinPrice) OR MaxPrice IS NULL OR isnan(MaxPrice) OR TradedVolume IS NULL)), 0) AS BIGINT) AS n_incomplete,
       CAST(sum(n - 1) AS BIGINT) AS n_repeat_extra,
       CAST(coalesce(sum(n) FILTER (WHERE StartPrice = 0), 0) AS BIGINT) AS n_zero_price,
       CAST(coalesce(sum(n) FILTER (WHERE NOT regexp_full_match(Time, '\d{2}:\d{2}')), 0) AS BIGINT) AS n_unpadded_time,
       CAST(coalesce(sum(n) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE)
                                          > CAST(try_strptime(Date, '%Y-%m-%d') AS DATE)), 0) AS BIGINT) AS n_late
FROM g GROUP BY Date
