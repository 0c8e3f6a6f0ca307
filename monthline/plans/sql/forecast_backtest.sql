WITH pairs AS (
  SELECT a.series_id, a.period_date, b.value AS x, a.value AS y
  FROM series_values a JOIN series_values b
    ON b.series_id = a.series_id AND b.period_date = CAST(a.period_date - INTERVAL 1 MONTH AS DATE)
), fits AS (
  SELECT t.series_id, t.period_date, t.x, t.y, regr_intercept(p.y, p.x) + regr_slope(p.y, p.x) * t.x AS forecast
  FROM pairs t JOIN pairs p ON p.series_id = t.series_id AND p.period_date < t.period_date
  GROUP BY t.series_id, t.period_date, t.x, t.y HAVING count(*) >= 3 AND min(p.x) < max(p.x)
)
SELECT s.series_id, count(f.y) AS n_forecasts, avg(abs(f.forecast - f.y)) AS model_mae, avg(abs(f.x - f.y)) AS naive_mae
FROM (SELECT DISTINCT series_id FROM series_values) s LEFT JOIN fits f USING (series_id)
GROUP BY s.series_id
