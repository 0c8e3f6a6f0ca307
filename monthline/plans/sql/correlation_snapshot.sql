WITH u AS (
  SELECT CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(unemployment_rate) AS rate
  FROM unemployment_headline GROUP BY 1
), p AS (
  SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, monthly_return AS r FROM equities_monthly
), ix AS (SELECT ym, r AS spx FROM p WHERE ticker = (SELECT ticker FROM index_ticker)),
j AS (
  SELECT p.ticker, ix.spx, p.r AS etf, u.rate
  FROM p JOIN ix USING (ym) JOIN u USING (ym), default_window w
  WHERE p.ym BETWEEN w.start_month AND w.end_month
), t AS (SELECT DISTINCT ticker FROM p WHERE ticker <> (SELECT ticker FROM index_ticker))
SELECT t.ticker,
  CASE WHEN regr_count(j.rate, j.spx) >= 2 AND regr_sxx(j.rate, j.spx) > 0 AND regr_syy(j.rate, j.spx) > 0
       THEN corr(j.rate, j.spx) END AS corr_spx_unemp,
  CASE WHEN regr_count(j.rate, j.etf) >= 2 AND regr_sxx(j.rate, j.etf) > 0 AND regr_syy(j.rate, j.etf) > 0
       THEN corr(j.rate, j.etf) END AS corr_etf_unemp
FROM t LEFT JOIN j USING (ticker)
GROUP BY t.ticker
