WITH complete AS (
  SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
  FROM price_bars
  WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
    AND StartPrice IS NOT NULL AND NOT isnan(StartPrice)
    AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice)
    AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
    AND TradedVolume IS NOT NULL
), daily AS (
  SELECT ISIN, Date,
         first(StartPrice ORDER BY Time, StartPrice) AS o,
         last(StartPrice ORDER BY Time, StartPrice) AS c,
         min(MinPrice) AS l, max(MaxPrice) AS h, CAST(sum(TradedVolume) AS BIGINT) AS v
  FROM complete GROUP BY ISIN, Date
), lagged AS (
  SELECT *, lag(o) OVER (PARTITION BY ISIN ORDER BY Date) AS p FROM daily
), report AS (
  SELECT ISIN, Date,
         round_even(o * 100, 0) / 100 AS opening_price_eur,
         round_even(c * 100, 0) / 100 AS closing_price_eur,
         round_even(l * 100, 0) / 100 AS minimum_price_eur,
         round_even(h * 100, 0) / 100 AS maximum_price_eur,
         v AS daily_traded_volume,
         round_even((CASE WHEN p IS NULL THEN NULL
                          WHEN p = 0 THEN (CASE WHEN o > 0 THEN CAST('inf' AS DOUBLE)
                                                WHEN o < 0 THEN CAST('-inf' AS DOUBLE) END)
                          ELSE (o - p) / p * 100 END) * 100, 0) / 100 AS "change_prev_closing_%"
  FROM lagged
), prices AS (
  SELECT * FROM report WHERE Date >= '2025-02-03'
), days AS (
  SELECT Date, row_number() OVER (ORDER BY Date) AS t FROM (SELECT DISTINCT Date FROM prices)
), ranges AS (
  SELECT ISIN, min(Date) AS first_day, max(Date) AS last_day FROM prices GROUP BY ISIN
), filled AS (
  SELECT r.ISIN, d.Date, d.t, p.Date AS traded_day, p.closing_price_eur AS c, p.daily_traded_volume AS v
  FROM ranges r JOIN days d ON d.Date BETWEEN r.first_day AND r.last_day
  ASOF JOIN prices p ON p.ISIN = r.ISIN AND d.Date >= p.Date
), priced AS (
  SELECT ISIN, t, c FROM filled WHERE c > 0
), ranked AS (
  SELECT a.ISIN, a.t, a.c, row_number() OVER (PARTITION BY a.t ORDER BY a.c / b.c DESC, a.ISIN) AS place, count(*) OVER (PARTITION BY a.t) AS n
  FROM priced a JOIN priced b ON b.ISIN = a.ISIN AND b.t = a.t - 5
), held AS (
  SELECT r.t, count(*) AS n_held, avg(coalesce(p.c / r.c - 1, 0)) AS day_return
  FROM ranked r LEFT JOIN priced p ON p.ISIN = r.ISIN AND p.t = r.t + 1
  WHERE place <= ceil(n / 10.0) GROUP BY r.t
), steps AS (
  SELECT n.Date, d.t, coalesce(n_held, 0) AS n_held, coalesce(day_return, 0) AS day_return
  FROM days d JOIN days n ON n.t = d.t + 1 LEFT JOIN held h ON h.t = d.t WHERE d.t >= 6
)
SELECT Date, n_held, day_return, 100 * product(1 + day_return) OVER (ORDER BY t) AS value FROM steps
