WITH e AS (
  SELECT response_id, fetched_at, unnest(from_json(json_extract(body, '$.Results.series'),
         '[{"seriesID":"VARCHAR","data":[{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR","footnotes":[{"code":"VARCHAR"}]}]}]')) AS entry
  FROM gate WHERE reason IS NULL
), o AS (SELECT response_id, fetched_at, entry.seriesID AS series_id, unnest(entry.data) AS obs FROM e),
r AS (
  SELECT series_id, make_date(TRY_CAST(obs.year AS INTEGER), TRY_CAST(substr(obs.period, 2, 2) AS INTEGER), 1) AS period_date,
         fetched_at, response_id, max(TRY_CAST(obs.value AS DOUBLE)) AS value,
         bool_or(coalesce(list_contains([f.code FOR f IN obs.footnotes], 'P'), false)) AS preliminary
  FROM o
  WHERE series_id IS NOT NULL AND regexp_full_match(obs.year, '[0-9]{4}') AND regexp_full_match(obs.period, 'M(0[1-9]|1[0-2])')
    AND regexp_full_match(obs.value, '-?[0-9]+(\.[0-9]+)?')
  GROUP BY ALL
), m AS (
  SELECT series_id, period_date, arg_min(value, (fetched_at, response_id)) FILTER (WHERE preliminary) AS first_preliminary,
         arg_max(value, (fetched_at, response_id)) AS latest_value,
         arg_max(preliminary, (fetched_at, response_id)) AS still_preliminary
  FROM r GROUP BY 1, 2 HAVING bool_or(preliminary)
)
SELECT *, latest_value - first_preliminary AS revision FROM m
