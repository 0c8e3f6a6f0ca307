WITH w AS (SELECT * FROM default_window),
um AS (
  SELECT CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(unemployment_rate) AS r
  FROM unemployment_headline, w WHERE period_date BETWEEN w.start_month AND w.end_month GROUP BY 1
), lt AS (SELECT * FROM um ORDER BY ym DESC LIMIT 1),
kpi AS (
  SELECT a.r AS latest, a.r - p1.r AS mom_pp, a.r - p12.r AS yoy_pp
  FROM lt a
  LEFT JOIN um p1 ON p1.ym = CAST(a.ym - INTERVAL 1 MONTH AS DATE)
  LEFT JOIN um p12 ON p12.ym = CAST(a.ym - INTERVAL 12 MONTH AS DATE)
), pm AS (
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
  SELECT f.ticker,
         CASE WHEN count(jp.r) >= 3 AND regr_sxx(jp.gr, jp.r) > 0 AND regr_syy(jp.gr, jp.r) > 0 THEN corr(jp.gr, jp.r) END AS corr
  FROM fund_map f LEFT JOIN jp ON jp.ticker = f.ticker GROUP BY f.ticker
), labels AS (
  SELECT
    (SELECT printf('%.1f%%', latest) FROM kpi) AS rate_label,
    coalesce((SELECT CASE WHEN mom_pp IS NULL THEN '—'
                          ELSE printf('%+.1f pp MoM', mom_pp) END
                     || CASE WHEN yoy_pp IS NOT NULL
                             THEN printf(' · %+.1f pp YoY', yoy_pp)
                             ELSE '' END
              FROM kpi), '—') AS rate_detail
)
SELECT m.ticker, l.rate_label, l.rate_detail,
       CASE WHEN m.r1 IS NULL THEN '—'
            ELSE printf('%+.1f%%', m.r1 * 100) END AS momentum_label,
       CASE WHEN m.r3 IS NOT NULL AND m.r12 IS NOT NULL THEN
              '3m ' || printf('%+.1f%%', m.r3 * 100)
              || ' · 12m ' || printf('%+.1f%%', m.r12 * 100)
              || CASE WHEN j.ticker IS NULL THEN ''
                      WHEN j.corr IS NULL THEN ' · corr —'
                      ELSE ' · corr ' || printf('%+.2f', j.corr) END
            ELSE '—' END AS momentum_detail
FROM mom m LEFT JOIN jobs j USING (ticker), labels l
