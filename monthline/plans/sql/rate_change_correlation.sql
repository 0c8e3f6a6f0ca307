WITH u AS (SELECT period_date AS ym, unemployment_rate AS rate FROM unemployment_headline),
d AS (
  SELECT a.ym, a.rate - b.rate AS d1 FROM u a JOIN u b ON b.ym = CAST(a.ym - INTERVAL 1 MONTH AS DATE)
), p AS (
  SELECT e.ticker, e.monthly_return AS r, d.d1
  FROM equities_monthly e LEFT JOIN d ON d.ym = CAST(date_trunc('month', e.period_date) AS DATE)
)
SELECT ticker, CAST(regr_count(d1, r) AS BIGINT) AS n,
       CASE WHEN regr_count(d1, r) >= 3 AND regr_sxx(d1, r) > 0 AND regr_syy(d1, r) > 0 THEN corr(d1, r) END AS corr
FROM p GROUP BY ticker
