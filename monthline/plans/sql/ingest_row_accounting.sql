SELECT 'quotes' AS source, fetch_id AS batch_id, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS BIGINT) AS dropped_missing,
       CAST(0 AS BIGINT) AS dropped_invalid,
       CAST(count(DISTINCT CASE WHEN close IS NOT NULL AND NOT isnan(close)
                                THEN (ticker, date_trunc('month', trade_date)) END) AS BIGINT) AS rows_kept
FROM quote_landings GROUP BY fetch_id
UNION ALL
SELECT 'responses', g.response_id,
       CAST(count(o.response_id) AS BIGINT),
       CAST(count(*) FILTER (WHERE o.valid AND NOT o.num) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT o.valid) AS BIGINT),
       CAST(count(DISTINCT CASE WHEN o.valid AND o.num THEN (o.series_id, o.year, o.period, CAST(o.value AS DOUBLE)) END) AS BIGINT)
FROM gate g LEFT JOIN (
  SELECT *, coalesce(regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(period, 'M(0[1-9]|1[0-2])'), false) AS valid,
         coalesce(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?'), false) AS num
  FROM observations) o ON o.response_id = g.response_id
WHERE g.reason IS NULL
GROUP BY g.response_id
