WITH v AS (
  SELECT 'LFR00000001' AS series_id, period_date, unemployment_rate AS value FROM unemployment_headline
  UNION ALL
  SELECT sector_code, period_date, employment_thousands FROM employment_sector
)
SELECT a.series_id, a.period_date, a.value, a.value - b.value AS delta_1m, a.value - c.value AS delta_12m
FROM v a
LEFT JOIN v b ON b.series_id = a.series_id AND b.period_date = CAST(a.period_date - INTERVAL 1 MONTH AS DATE)
LEFT JOIN v c ON c.series_id = a.series_id AND c.period_date = CAST(a.period_date - INTERVAL 12 MONTH AS DATE)
