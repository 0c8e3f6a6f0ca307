WITH m AS (
  SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, adj_close, monthly_return FROM equities_monthly
), ix AS (SELECT ym, monthly_return AS index_return FROM m WHERE ticker = (SELECT ticker FROM index_ticker)),
u AS (
  SELECT a.period_date AS ym, a.unemployment_rate, a.unemployment_rate - b.unemployment_rate AS rate_change
  FROM unemployment_headline a LEFT JOIN unemployment_headline b ON b.period_date = CAST(a.period_date - INTERVAL 1 MONTH AS DATE)
), s AS (
  SELECT sector_name, period_date AS ym, avg(employment_thousands) AS employment_thousands FROM employment_sector GROUP BY 1, 2
), g AS (
  SELECT *, employment_thousands / nullif(lag(employment_thousands) OVER (PARTITION BY sector_name ORDER BY ym), 0) - 1
         AS employment_growth FROM s
)
SELECT m.ticker, m.ym, f.universe_id, m.adj_close, m.monthly_return, ix.index_return, u.unemployment_rate, u.rate_change,
       f.sector_name, g.employment_thousands, g.employment_growth
FROM m JOIN fund_map f USING (ticker) LEFT JOIN ix USING (ym) LEFT JOIN u USING (ym)
LEFT JOIN g ON g.sector_name = f.sector_name AND g.ym = m.ym
