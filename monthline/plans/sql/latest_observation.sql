WITH v AS (
  SELECT 'LFR00000001' AS series_id, period_date, unemployment_rate AS value FROM unemployment_headline
  UNION ALL SELECT sector_code, period_date, employment_thousands FROM employment_sector
  UNION ALL SELECT ticker, period_date, adj_close FROM equities_monthly
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period_date DESC) AS rn FROM v
)
SELECT series_id, CAST(date_trunc('month', period_date) AS DATE) AS ym, value FROM ranked WHERE rn = 1
