WITH v AS (
  SELECT ISIN, 'Mnemonic' AS attr, Mnemonic AS s, CAST(NULL AS DECIMAL(38,0)) AS x FROM price_bars WHERE Mnemonic IS NOT NULL
  UNION ALL SELECT ISIN, 'SecurityDesc', SecurityDesc, NULL FROM price_bars WHERE SecurityDesc IS NOT NULL
  UNION ALL SELECT ISIN, 'SecurityType', SecurityType, NULL FROM price_bars WHERE SecurityType IS NOT NULL
  UNION ALL SELECT ISIN, 'Currency', Currency, NULL FROM price_bars WHERE Currency IS NOT NULL
  UNION ALL SELECT ISIN, 'SecurityID', NULL, CAST(SecurityID AS DECIMAL(38,0)) FROM price_bars WHERE SecurityID IS NOT NULL
),
c AS (SELECT ISIN, attr, s, x, count(*) AS cnt FROM v GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY ISIN, attr ORDER BY cnt DESC, x ASC, s ASC) AS rn,
         count(*) OVER (PARTITION BY ISIN, attr) AS nd
  FROM c
),
isins AS (SELECT DISTINCT ISIN FROM price_bars)
SELECT i.ISIN,
       max(s) FILTER (WHERE attr = 'Mnemonic' AND rn = 1) AS Mnemonic,
       max(s) FILTER (WHERE attr = 'SecurityDesc' AND rn = 1) AS SecurityDesc,
       max(s) FILTER (WHERE attr = 'SecurityType' AND rn = 1) AS SecurityType,
       max(s) FILTER (WHERE attr = 'Currency' AND rn = 1) AS Currency,
       CAST(max(x) FILTER (WHERE attr = 'SecurityID' AND rn = 1) AS BIGINT) AS SecurityID,
       CAST(coalesce(max(nd), 0) AS INTEGER) AS n_variants
FROM isins i LEFT JOIN best b ON b.ISIN = i.ISIN
GROUP BY i.ISIN
