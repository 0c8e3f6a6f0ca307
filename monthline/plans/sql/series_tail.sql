SELECT ticker, CAST(rk AS INTEGER) AS rank, period_date, monthly_return FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period_date DESC) AS rk
  FROM equities_monthly WHERE monthly_return IS NOT NULL
) WHERE rk <= 3
