WITH v AS (
  SELECT 'LFR00000001' AS series_id, period_date, unemployment_rate AS value FROM unemployment_headline
  UNION ALL SELECT sector_code, period_date, employment_thousands FROM employment_sector
), pairs AS (
  SELECT a.series_id, b.value AS x, a.value AS y
  FROM v a LEFT JOIN v b ON b.series_id = a.series_id AND b.period_date = CAST(a.period_date - INTERVAL 1 MONTH AS DATE)
), fit AS (
  SELECT series_id, CAST(regr_count(y, x) AS BIGINT) AS n_pairs,
         CASE WHEN regr_count(y, x) >= 3 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
         CASE WHEN regr_count(y, x) >= 3 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope
  FROM pairs GROUP BY series_id
), last AS (SELECT series_id, max(period_date) AS last_month, arg_max(value, period_date) AS lv FROM v GROUP BY 1)
SELECT f.series_id, f.n_pairs, f.intercept, f.slope, l.last_month,
       CAST(l.last_month + INTERVAL 1 MONTH AS DATE) AS forecast_month, f.intercept + f.slope * l.lv AS forecast
FROM fit f JOIN last l USING (series_id)
