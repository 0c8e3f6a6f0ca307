WITH bounds AS (SELECT 2000 AS lo, CAST(max(year(fetched_at AT TIME ZONE 'UTC')) AS INTEGER) AS hi FROM stat_responses),
ids AS (
  SELECT 'LFR00000001' AS series_id UNION SELECT sector_code FROM series_catalog
  UNION SELECT unnest(series_requested) FROM stat_responses
), wanted AS (SELECT series_id, unnest(range(lo, hi + 1)) AS y, hi FROM ids, bounds WHERE series_id IS NOT NULL),
asked AS (
  SELECT unnest(r.series_requested) AS series_id, r.start_year AS a, least(r.end_year, r.start_year + 19) AS b
  FROM stat_responses r JOIN gate g USING (response_id) WHERE g.reason IS NULL
), e AS (
  SELECT response_id, fetched_at, unnest(from_json(json_extract(body, '$.Results.series'),
         '[{"seriesID":"VARCHAR","data":[{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR","footnotes":[{"code":"VARCHAR"}]}]}]')) AS entry
  FROM gate WHERE reason IS NULL
), o AS (SELECT response_id, fetched_at, entry.seriesID AS series_id, unnest(entry.data) AS obs FROM e),
given AS (
  SELECT series_id, CAST(obs.year AS INTEGER) AS y, obs.period AS period, fetched_at, response_id,
         bool_or(coalesce(list_contains([f.code FOR f IN obs.footnotes], 'P'), false)) AS preliminary
  FROM o
  WHERE regexp_full_match(obs.year, '[0-9]{4}') AND regexp_full_match(obs.period, 'M(0[1-9]|1[0-2])')
    AND regexp_full_match(obs.value, '-?[0-9]+(\.[0-9]+)?')
  GROUP BY ALL
), changing AS (
  SELECT DISTINCT series_id, y FROM (
    SELECT series_id, y, period, arg_max(preliminary, (fetched_at, response_id)) AS still FROM given GROUP BY 1, 2, 3)
  WHERE still
), due AS (
  SELECT w.series_id, w.y FROM wanted w
  WHERE w.y = w.hi OR EXISTS (SELECT 1 FROM changing c WHERE c.series_id = w.series_id AND c.y = w.y)
     OR NOT EXISTS (SELECT 1 FROM asked q WHERE q.series_id = w.series_id AND w.y BETWEEN q.a AND q.b)
), runs AS (SELECT series_id, y, y - row_number() OVER (PARTITION BY series_id ORDER BY y) AS run FROM due),
parts AS (SELECT *, (y - min(y) OVER (PARTITION BY series_id, run)) // 20 AS part FROM runs)
SELECT series_id, CAST(min(y) AS INTEGER) AS start_year, CAST(max(y) AS INTEGER) AS end_year
FROM parts GROUP BY series_id, run, part
