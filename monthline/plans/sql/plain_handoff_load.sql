SELECT 'equities_monthly' AS store, coalesce(b.ticker, t.ticker) AS series_key, coalesce(b.period_date, t.period_date) AS period_date,
       CASE WHEN b.ticker IS NOT NULL THEN b.adj_close ELSE t.adj_close END AS value,
       CASE WHEN b.ticker IS NOT NULL THEN b.monthly_return ELSE t.monthly_return END AS monthly_return, t.fetched_at
FROM price_month_store t FULL OUTER JOIN equities_monthly b ON b.ticker = t.ticker AND b.period_date = t.period_date
UNION ALL
SELECT 'unemployment_headline', 'LFR00000001', period_date, unemployment_rate, NULL, NULL FROM unemployment_headline
UNION ALL
SELECT 'employment_sector', sector_code, period_date, employment_thousands, NULL, NULL FROM employment_sector
