WITH r AS (
  SELECT e.ticker, e.period_date, e.monthly_return,
         row_number() OVER (PARTITION BY e.ticker ORDER BY e.period_date) AS rn
  FROM equities_monthly e WHERE e.monthly_return IS NOT NULL AND e.ticker IN (SELECT ticker FROM funds)
), c AS (
  SELECT a.ticker, CAST(date_trunc('month', a.period_date) AS DATE) AS ym,
         CASE WHEN a.rn >= 12 THEN product(1 + b.monthly_return) - 1 END AS r12
  FROM r a JOIN r b ON b.ticker = a.ticker AND b.rn BETWEEN a.rn - 11 AND a.rn
  GROUP BY a.ticker, a.period_date, a.rn
), s AS (
  SELECT sector_name, CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(employment_thousands) AS e
  FROM employment_sector GROUP BY 1, 2
)
SELECT c.ticker, c.ym, f.sector_name, c.r12, s.e / nullif(s12.e, 0) - 1 AS emp_yoy
FROM c JOIN fund_map f ON f.ticker = c.ticker
JOIN s ON s.sector_name = f.sector_name AND s.ym = c.ym
LEFT JOIN s s12 ON s12.sector_name = f.sector_name AND s12.ym = CAST(c.ym - INTERVAL 12 MONTH AS DATE)
