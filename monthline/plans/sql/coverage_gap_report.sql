WITH v AS (
  SELECT 'equities_monthly' AS source, ticker AS series_id, CAST(date_trunc('month', period_date) AS DATE) AS m FROM equities_monthly
  UNION ALL SELECT 'unemployment_headline', 'LFR00000001', CAST(date_trunc('month', period_date) AS DATE) FROM unemployment_headline
  UNION ALL SELECT 'employment_sector', sector_code, CAST(date_trunc('month', period_date) AS DATE) FROM employment_sector
), span AS (SELECT source, series_id, min(m) AS lo, max(m) AS hi FROM v GROUP BY 1, 2),
allm AS (
  SELECT source, series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM span
)
SELECT a.source, a.series_id, a.missing_month FROM allm a
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.source = a.source AND v.series_id = a.series_id AND v.m = a.missing_month)
