WITH p AS (
  SELECT coalesce(b.period_date, t.period_date) AS period_date, coalesce(b.ticker, t.ticker) AS ticker,
         (b.ticker IS NOT NULL AND (t.ticker IS NULL OR t.fetched_at <= b.fetched_at)) AS take,
         b.adj_close AS b_close, b.monthly_return AS b_ret, b.fetched_at AS b_at,
         t.adj_close AS t_close, t.monthly_return AS t_ret, t.fetched_at AS t_at
  FROM price_month_store t FULL OUTER JOIN equities_monthly b ON b.ticker = t.ticker AND b.period_date = t.period_date
)
SELECT 'equities_monthly' AS store, ticker AS series_key, period_date,
       CASE WHEN take THEN b_close ELSE t_close END AS value,
       CASE WHEN take THEN b_ret ELSE t_ret END AS monthly_return,
       CASE WHEN take THEN b_at ELSE t_at END AS fetched_at
FROM p
UNION ALL
SELECT 'unemployment_headline', 'LFR00000001', period_date, unemployment_rate, NULL, fetched_at FROM unemployment_headline
UNION ALL
SELECT 'employment_sector', sector_code, period_date, employment_thousands, NULL, fetched_at FROM employment_sector
