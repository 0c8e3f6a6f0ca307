SELECT ticker, CAST(rk AS INTEGER) AS rank, period_date, adj_close, monthly_return FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period_date) AS rk FROM equities_monthly
) WHERE rk <= 8
