WITH readable AS (
  SELECT response_id, fetched_at, status,
         from_json(json_extract(body, '$.Results.series'),
                   '[{"seriesID":"VARCHAR","data":[{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR"}]}]') AS series
  FROM gate WHERE reason IS DISTINCT FROM 'malformed'
), e AS (
  SELECT response_id, fetched_at, status, unnest(series) AS entry, generate_subscripts(series, 1) - 1 AS series_index
  FROM readable
)
SELECT response_id, fetched_at, status, CAST(series_index AS INTEGER) AS series_index, entry.seriesID AS series_id,
       coalesce(list_filter(entry.data, lambda o: regexp_full_match(o.year, '[0-9]{4}')),
                []) AS data
FROM e
