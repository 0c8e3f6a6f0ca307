SELECT ticker, CAST(count(*) AS BIGINT) AS months, CAST(count(monthly_return) AS BIGINT) AS n_returns,
       avg(monthly_return) AS mean_return, stddev_samp(monthly_return) AS volatility,
       min(monthly_return) AS worst_return, max(monthly_return) AS best_return,
       min(period_date) AS first_month, max(period_date) AS last_month
FROM equities_monthly GROUP BY ticker
