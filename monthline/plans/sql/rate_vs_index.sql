WITH ix AS (
  SELECT CAST(date_trunc('month', period_date) AS DATE) AS ym, max(adj_close) AS c
  FROM equities_monthly, default_window w
  WHERE ticker = (SELECT ticker FROM index_ticker) AND period_date BETWEEN w.start_month AND w.end_month
  GROUP BY 1
), first_close AS (SELECT c AS c0 FROM ix ORDER BY ym LIMIT 1),
u AS (
  SELECT CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(unemployment_rate) AS unemployment_rate
  FROM unemployment_headline, default_window w WHERE period_date BETWEEN w.start_month AND w.end_month GROUP BY 1
)
SELECT u.ym, u.unemployment_rate, ix.c / nullif(f.c0, 0) * 100 AS spx_indexed
FROM u JOIN ix USING (ym), first_close f
