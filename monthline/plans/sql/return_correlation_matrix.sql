WITH r AS (
  SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, monthly_return AS v
  FROM equities_monthly WHERE monthly_return IS NOT NULL
), pairs AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b
  FROM funds a JOIN funds b ON a.universe_id = b.universe_id AND a.ticker < b.ticker
  UNION
  SELECT ticker, (SELECT ticker FROM index_ticker) FROM funds WHERE ticker <> (SELECT ticker FROM index_ticker)
), x AS (
  SELECT p.ticker_a, p.ticker_b, ra.v AS va, rb.v AS vb
  FROM pairs p JOIN r ra ON ra.ticker = p.ticker_a JOIN r rb ON rb.ticker = p.ticker_b AND rb.ym = ra.ym
)
SELECT p.ticker_a, p.ticker_b, CAST(count(x.va) AS BIGINT) AS n,
       CASE WHEN count(x.va) >= 3 AND regr_sxx(x.vb, x.va) > 0 AND regr_syy(x.vb, x.va) > 0 THEN corr(x.vb, x.va) END AS corr
FROM pairs p LEFT JOIN x USING (ticker_a, ticker_b)
GROUP BY p.ticker_a, p.ticker_b
