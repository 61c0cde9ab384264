WITH l AS (
  SELECT source_key, line_no, line, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
  FROM bar_file_lines
),
h AS (SELECT source_key, list_transform(string_split(t, ','), lambda x: trim(x)) AS names FROM l WHERE line_no = 1),
raw AS (
  SELECT l.source_key, l.line_no, l.line, h.names,
         regexp_extract_all(',' || t, ',( *"(?:[^"]|"")*" *|[^,]*)', 1) AS fields
  FROM l LEFT JOIN h USING (source_key)
  WHERE l.line_no > 1 AND trim(t) <> ''
),
p AS (
  SELECT source_key, line_no, line, names, len(fields) AS n_fields, coalesce(len(names), 0) AS n_names,
         list_transform(fields, lambda x: CASE
             WHEN (CASE WHEN starts_with(trim(x), '"') AND ends_with(trim(x), '"') AND length(trim(x)) >= 2
                        THEN replace(substr(trim(x), 2, length(trim(x)) - 2), '""', '"') ELSE trim(x) END)
                  IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                      '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
             ELSE (CASE WHEN starts_with(trim(x), '"') AND ends_with(trim(x), '"') AND length(trim(x)) >= 2
                        THEN replace(substr(trim(x), 2, length(trim(x)) - 2), '""', '"') ELSE trim(x) END)
             END) AS vals
  FROM raw
),
s AS (
  SELECT source_key, line_no, line, n_fields, n_names,
         CASE WHEN list_position(names, 'ISIN') > 0 THEN vals[list_position(names, 'ISIN')] END AS ISIN, CASE WHEN list_position(names, 'Mnemonic') > 0 THEN vals[list_position(names, 'Mnemonic')] END AS Mnemonic, CASE WHEN list_position(names, 'SecurityDesc') > 0 THEN vals[list_position(names, 'SecurityDesc')] END AS SecurityDesc, CASE WHEN list_position(names, 'SecurityType') > 0 THEN vals[list_position(names, 'SecurityType')] END AS SecurityType, CASE WHEN list_position(names, 'Currency') > 0 THEN vals[list_position(names, 'Currency')] END AS Currency,
         CASE WHEN list_position(names, 'SecurityID') > 0 THEN vals[list_position(names, 'SecurityID')] END AS SecurityID, CASE WHEN list_position(names, 'Date') > 0 THEN vals[list_position(names, 'Date')] END AS Date, CASE WHEN list_position(names, 'Time') > 0 THEN vals[list_position(names, 'Time')] END AS Time, CASE WHEN list_position(names, 'StartPrice') > 0 THEN vals[list_position(names, 'StartPrice')] END AS StartPrice, CASE WHEN list_position(names, 'MaxPrice') > 0 THEN vals[list_position(names, 'MaxPrice')] END AS MaxPrice, CASE WHEN list_position(names, 'MinPrice') > 0 THEN vals[list_position(names, 'MinPrice')] END AS MinPrice,
         CASE WHEN list_position(names, 'EndPrice') > 0 THEN vals[list_position(names, 'EndPrice')] END AS EndPrice, CASE WHEN list_position(names, 'TradedVolume') > 0 THEN vals[list_position(names, 'TradedVolume')] END AS TradedVolume, CASE WHEN list_position(names, 'NumberOfTrades') > 0 THEN vals[list_position(names, 'NumberOfTrades')] END AS NumberOfTrades, CASE WHEN list_position(names, 'Venue') > 0 THEN vals[list_position(names, 'Venue')] END AS Venue
  FROM p
)
SELECT source_key, line_no, ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time,
       StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades, Venue
FROM s
