WITH u AS (SELECT period_date AS ym, unemployment_rate AS rate FROM unemployment_headline),
d AS (SELECT a.ym, a.rate - b.rate AS d1 FROM u a JOIN u b ON b.ym = CAST(a.ym - INTERVAL 1 MONTH AS DATE)),
p AS (SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, monthly_return AS r FROM equities_monthly),
lags AS (SELECT unnest(range(-6, 7)) AS lag),
x AS (
  SELECT p.ticker, lags.lag, p.r, d.d1
  FROM p CROSS JOIN lags LEFT JOIN d ON d.ym = CAST(p.ym + to_months(lags.lag) AS DATE)
)
SELECT ticker, CAST(lag AS INTEGER) AS lag, CAST(regr_count(d1, r) AS BIGINT) AS n,
       CASE WHEN regr_count(d1, r) >= 3 AND regr_sxx(d1, r) > 0 AND regr_syy(d1, r) > 0 THEN corr(d1, r) END AS corr
FROM x GROUP BY ticker, lag
