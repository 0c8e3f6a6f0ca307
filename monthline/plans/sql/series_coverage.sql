WITH v AS (
  SELECT 'equities_monthly' AS "table", ticker AS series_key, period_date FROM equities_monthly
  UNION ALL SELECT 'unemployment_headline', 'LFR00000001', period_date FROM unemployment_headline
  UNION ALL SELECT 'employment_sector', sector_code, period_date FROM employment_sector
)
SELECT "table", series_key, min(period_date) AS first_date, max(period_date) AS last_date, CAST(count(*) AS BIGINT) AS rows
FROM v GROUP BY 1, 2
UNION ALL
SELECT "table", NULL, min(period_date), max(period_date), CAST(count(*) AS BIGINT) FROM v GROUP BY 1
