SELECT ticker, period_date, adj_close,
       adj_close / nullif(first_value(adj_close) OVER (PARTITION BY ticker ORDER BY period_date), 0) * 100 AS indexed
FROM equities_monthly
