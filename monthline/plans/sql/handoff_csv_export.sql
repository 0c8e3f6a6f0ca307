SELECT period_date, ticker, adj_close, monthly_return, fetched_at FROM equities_monthly
