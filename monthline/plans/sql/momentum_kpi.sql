WITH m AS (
  SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(monthly_return) AS r
  FROM equities_monthly, default_window w
  WHERE period_date BETWEEN w.start_month AND w.end_month
  GROUP BY 1, 2
), k AS (
  SELECT ticker, r, row_number() OVER (PARTITION BY ticker ORDER BY ym DESC) AS rk FROM m WHERE r IS NOT NULL
), t AS (SELECT DISTINCT ticker FROM m)
SELECT t.ticker,
       max(CASE WHEN rk = 1 THEN r END) AS r1,
       CASE WHEN count(CASE WHEN rk <= 3 THEN 1 END) = 3 THEN product(CASE WHEN rk <= 3 THEN 1 + r END) - 1 END AS r3,
       CASE WHEN count(CASE WHEN rk <= 12 THEN 1 END) = 12 THEN product(CASE WHEN rk <= 12 THEN 1 + r END) - 1 END AS r12
FROM t LEFT JOIN k USING (ticker)
GROUP BY t.ticker
