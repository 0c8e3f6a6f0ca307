WITH w AS (SELECT * FROM default_window), c AS (
  SELECT 'unemployment' AS input, (SELECT count(*) FROM unemployment_headline, w WHERE period_date BETWEEN w.start_month AND w.end_month) AS rows
  UNION ALL
  SELECT 'equities', (SELECT count(*) FROM equities_monthly, w WHERE period_date BETWEEN w.start_month AND w.end_month)
  UNION ALL
  SELECT 'sector employment', (SELECT count(*) FROM employment_sector, w WHERE period_date BETWEEN w.start_month AND w.end_month)
)
SELECT input, CAST(rows AS BIGINT) AS rows, rows > 0 AS has_rows FROM c
