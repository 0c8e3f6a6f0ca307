WITH r AS (
  SELECT ticker, period_date, monthly_return,
         row_number() OVER (PARTITION BY ticker ORDER BY period_date) AS rn
  FROM equities_monthly WHERE monthly_return IS NOT NULL
)
SELECT a.ticker, a.period_date, a.monthly_return,
       CASE WHEN a.rn >= 12 THEN product(1 + b.monthly_return) - 1 END AS compound
FROM r a JOIN r b ON b.ticker = a.ticker AND b.rn BETWEEN a.rn - 11 AND a.rn
GROUP BY a.ticker, a.period_date, a.monthly_return, a.rn
