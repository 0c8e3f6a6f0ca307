SELECT CAST(date_trunc('month', period_date) AS DATE) AS ym, ticker,
       max(adj_close) AS adj_close, avg(monthly_return) AS monthly_return
FROM equities_monthly GROUP BY 1, 2
