WITH fr AS (
  SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(monthly_return) AS r
  FROM equities_monthly, default_window w WHERE period_date BETWEEN w.start_month AND w.end_month GROUP BY 1, 2
), sm AS (
  SELECT sector_name, CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(employment_thousands) AS e
  FROM employment_sector, default_window w WHERE period_date BETWEEN w.start_month AND w.end_month GROUP BY 1, 2
), g AS (
  SELECT sector_name, ym, e / nullif(lag(e) OVER (PARTITION BY sector_name ORDER BY ym), 0) - 1 AS gr FROM sm
), p AS (
  SELECT f.ticker, fr.r, g.gr
  FROM fund_map f JOIN fr ON fr.ticker = f.ticker JOIN g ON g.sector_name = f.sector_name AND g.ym = fr.ym
  WHERE fr.r IS NOT NULL AND g.gr IS NOT NULL
)
SELECT f.ticker, f.sector_name, count(p.r) AS n,
       CASE WHEN count(p.r) >= 3 AND regr_sxx(p.gr, p.r) > 0 AND regr_syy(p.gr, p.r) > 0 THEN corr(p.gr, p.r) END AS corr
FROM fund_map f LEFT JOIN p ON p.ticker = f.ticker
GROUP BY f.ticker, f.sector_name
