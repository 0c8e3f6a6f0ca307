SELECT CAST(date_trunc('month', e.period_date) AS DATE) AS ym, e.ticker,
       max(e.adj_close) AS adj_close, avg(e.monthly_return) AS monthly_return,
       avg(u.unemployment_rate) AS unemployment_rate
FROM equities_monthly e
LEFT JOIN unemployment_headline u
  ON CAST(date_trunc('month', u.period_date) AS DATE) = CAST(date_trunc('month', e.period_date) AS DATE)
GROUP BY 1, 2
