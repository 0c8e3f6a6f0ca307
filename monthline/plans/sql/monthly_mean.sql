SELECT CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(unemployment_rate) AS unemployment_rate
FROM unemployment_headline GROUP BY 1
