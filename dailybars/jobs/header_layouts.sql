WITH h AS (
  SELECT regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS columns
  FROM bar_file_lines WHERE line_no = 1
)
SELECT columns, CAST(len(string_split(columns, ',')) AS INTEGER) AS n_columns, count(*) AS n_files,
       list_has_all(string_split(columns, ','),
                    ['ISIN', 'Mnemonic', 'Date', 'Time', 'StartPrice', 'EndPrice', 'MinPrice', 'MaxPrice', 'TradedVolume'])
         AS has_report_columns
FROM h GROUP BY columns
