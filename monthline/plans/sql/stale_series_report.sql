WITH latest AS (
  SELECT 'quote_landings' AS source, q.ticker AS series_id, CAST(date_trunc('month', max(e.period_date)) AS DATE) AS latest_month
  FROM (SELECT DISTINCT ticker FROM quote_landings) q LEFT JOIN equities_monthly e USING (ticker) GROUP BY 2
  UNION ALL
  SELECT 'stat_responses', n.series_id, max(v.period_date)
  FROM (SELECT DISTINCT entry.seriesID AS series_id FROM entries WHERE entry.seriesID IS NOT NULL) n
  LEFT JOIN series_values v USING (series_id) GROUP BY 2
), newest AS (SELECT source, max(latest_month) AS newest_month FROM latest GROUP BY 1)
SELECT source, series_id, latest_month, newest_month,
       CAST(date_diff('month', latest_month, newest_month) AS INTEGER) AS months_behind
FROM latest JOIN newest USING (source)
WHERE latest_month IS NULL OR latest_month < newest_month
