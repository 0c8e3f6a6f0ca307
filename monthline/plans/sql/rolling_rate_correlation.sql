WITH u AS (SELECT period_date AS ym, unemployment_rate AS rate FROM unemployment_headline),
p AS (
  SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(monthly_return) AS r
  FROM equities_monthly GROUP BY 1, 2
), pairs AS (
  SELECT p.ticker, p.ym, p.r, u.rate FROM p JOIN u USING (ym) WHERE p.r IS NOT NULL
)
SELECT p.ticker, p.ym, CAST(count(q.r) AS BIGINT) AS n,
       CASE WHEN count(q.r) >= 12 AND regr_sxx(q.rate, q.r) > 0 AND regr_syy(q.rate, q.r) > 0
            THEN corr(q.rate, q.r) END AS corr
FROM p LEFT JOIN pairs q ON q.ticker = p.ticker AND q.ym <= p.ym AND q.ym > CAST(p.ym - INTERVAL 36 MONTH AS DATE)
GROUP BY p.ticker, p.ym
