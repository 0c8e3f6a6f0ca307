WITH m AS (
  SELECT CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(unemployment_rate) AS r
  FROM unemployment_headline, default_window w
  WHERE period_date BETWEEN w.start_month AND w.end_month
  GROUP BY 1
), latest AS (SELECT * FROM m ORDER BY ym DESC LIMIT 1)
SELECT a.ym, a.r AS latest, a.r - p1.r AS mom_pp, a.r - p12.r AS yoy_pp
FROM latest a
LEFT JOIN m p1 ON p1.ym = CAST(a.ym - INTERVAL 1 MONTH AS DATE)
LEFT JOIN m p12 ON p12.ym = CAST(a.ym - INTERVAL 12 MONTH AS DATE)
