WITH w AS (SELECT * FROM default_window),
pm AS (
  SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(monthly_return) AS r
  FROM equities_monthly, w WHERE period_date BETWEEN w.start_month AND w.end_month GROUP BY 1, 2
), k AS (
  SELECT ticker, r, row_number() OVER (PARTITION BY ticker ORDER BY ym DESC) AS rk FROM pm WHERE r IS NOT NULL
), mom AS (
  SELECT t.ticker,
         max(CASE WHEN rk = 1 THEN r END) AS r1,
         CASE WHEN count(CASE WHEN rk <= 3 THEN 1 END) = 3 THEN product(CASE WHEN rk <= 3 THEN 1 + r END) - 1 END AS r3,
         CASE WHEN count(CASE WHEN rk <= 12 THEN 1 END) = 12 THEN product(CASE WHEN rk <= 12 THEN 1 + r END) - 1 END AS r12
  FROM (SELECT DISTINCT ticker FROM pm) t LEFT JOIN k USING (ticker) GROUP BY t.ticker
), sm AS (
  SELECT sector_name, CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(employment_thousands) AS e
  FROM employment_sector, w WHERE period_date BETWEEN w.start_month AND w.end_month GROUP BY 1, 2
), g AS (
  SELECT sector_name, ym, e / nullif(lag(e) OVER (PARTITION BY sector_name ORDER BY ym), 0) - 1 AS gr FROM sm
), jp AS (
  SELECT f.ticker, pm.r, g.gr
  FROM fund_map f JOIN pm ON pm.ticker = f.ticker JOIN g ON g.sector_name = f.sector_name AND g.ym = pm.ym
  WHERE pm.r IS NOT NULL AND g.gr IS NOT NULL
), jobs AS (
  SELECT f.ticker, f.sector_name, count(jp.r) AS n,
         CASE WHEN count(jp.r) >= 3 AND regr_sxx(jp.gr, jp.r) > 0 AND regr_syy(jp.gr, jp.r) > 0 THEN corr(jp.gr, jp.r) END AS corr
  FROM fund_map f LEFT JOIN jp ON jp.ticker = f.ticker GROUP BY f.ticker, f.sector_name
), u AS (
  SELECT CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(unemployment_rate) AS rate
  FROM unemployment_headline GROUP BY 1
), p AS (
  SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, monthly_return AS r FROM equities_monthly
), ix AS (SELECT ym, r AS spx FROM p WHERE ticker = (SELECT ticker FROM index_ticker)),
j AS (
  SELECT p.ticker, ix.spx, p.r AS etf, u.rate FROM p JOIN ix USING (ym) JOIN u USING (ym), w
  WHERE p.ym BETWEEN w.start_month AND w.end_month
), snap AS (
  SELECT t.ticker,
    CASE WHEN regr_count(j.rate, j.spx) >= 2 AND regr_sxx(j.rate, j.spx) > 0 AND regr_syy(j.rate, j.spx) > 0
         THEN corr(j.rate, j.spx) END AS corr_spx_unemp,
    CASE WHEN regr_count(j.rate, j.etf) >= 2 AND regr_sxx(j.rate, j.etf) > 0 AND regr_syy(j.rate, j.etf) > 0
         THEN corr(j.rate, j.etf) END AS corr_etf_unemp
  FROM (SELECT DISTINCT ticker FROM p WHERE ticker <> (SELECT ticker FROM index_ticker)) t LEFT JOIN j USING (ticker)
  GROUP BY t.ticker
)
SELECT f.ticker, f.universe_id, mom.r1, mom.r3, mom.r12, jobs.sector_name, CAST(jobs.n AS BIGINT) AS n, jobs.corr,
       snap.corr_spx_unemp, snap.corr_etf_unemp
FROM funds f LEFT JOIN mom USING (ticker) LEFT JOIN jobs USING (ticker) LEFT JOIN snap USING (ticker)
