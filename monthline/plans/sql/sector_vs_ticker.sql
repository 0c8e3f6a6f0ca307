WITH c AS (
  SELECT e.ticker, CAST(date_trunc('month', e.period_date) AS DATE) AS ym, max(e.adj_close) AS c
  FROM equities_monthly e, default_window w
  WHERE e.period_date BETWEEN w.start_month AND w.end_month AND e.ticker IN (SELECT ticker FROM funds)
  GROUP BY 1, 2
), i AS (
  SELECT ticker, ym, c / nullif(first_value(c) OVER (PARTITION BY ticker ORDER BY ym), 0) * 100 AS etf_indexed FROM c
), jobs AS (
  SELECT sector_name, CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(employment_thousands) AS employment_thousands
  FROM employment_sector, default_window w WHERE period_date BETWEEN w.start_month AND w.end_month GROUP BY 1, 2
)
SELECT i.ticker, i.ym, f.sector_name, jobs.employment_thousands, i.etf_indexed
FROM i JOIN fund_map f ON f.ticker = i.ticker JOIN jobs ON jobs.sector_name = f.sector_name AND jobs.ym = i.ym
