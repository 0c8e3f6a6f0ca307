SELECT fetch_id, fetched_at, ticker, trade_date, close FROM quote_landings
