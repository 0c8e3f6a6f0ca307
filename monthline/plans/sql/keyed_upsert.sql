SELECT coalesce(b.period_date, t.period_date) AS period_date, coalesce(b.ticker, t.ticker) AS ticker,
       CASE WHEN b.ticker IS NOT NULL THEN b.adj_close ELSE t.adj_close END AS adj_close,
       CASE WHEN b.ticker IS NOT NULL THEN b.monthly_return ELSE t.monthly_return END AS monthly_return,
       CASE WHEN b.ticker IS NOT NULL THEN b.fetched_at ELSE t.fetched_at END AS fetched_at
FROM price_month_store t FULL OUTER JOIN equities_monthly b ON b.ticker = t.ticker AND b.period_date = t.period_date
