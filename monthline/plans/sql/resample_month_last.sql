SELECT fetch_id, ticker, period_date, last_trade_date, adj_close FROM month_last
