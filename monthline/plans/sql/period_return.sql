SELECT fetch_id, ticker, period_date, adj_close, monthly_return FROM fetch_returns
