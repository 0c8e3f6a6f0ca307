WITH d AS (
  SELECT a.period_date AS ym, a.unemployment_rate - b.unemployment_rate AS d1
  FROM unemployment_headline a JOIN unemployment_headline b ON b.period_date = CAST(a.period_date - INTERVAL 1 MONTH AS DATE)
)
SELECT ticker, count(monthly_return) FILTER (d1 > 0) AS n_rising, avg(monthly_return) FILTER (d1 > 0) AS mean_rising,
       count(monthly_return) FILTER (d1 < 0) AS n_falling, avg(monthly_return) FILTER (d1 < 0) AS mean_falling
FROM equities_monthly e LEFT JOIN d ON d.ym = CAST(date_trunc('month', e.period_date) AS DATE)
GROUP BY ticker
