-- Status of every landed response: malformed, rejected status, or accepted.
gate AS (
  SELECT response_id, fetched_at, start_year, end_year, body,
         CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
              WHEN json_extract_string(body, '$.status') IS NULL
                OR json_extract_string(body, '$.status') <> 'REQUEST_SUCCEEDED' THEN 'status'
         END AS reason,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_extract_string(body, '$.status') END AS status
  FROM stat_responses
),
parsed AS (
  SELECT response_id, fetched_at,
         from_json(json_extract(body, '$.Results.series'),
                   '[{"seriesID":"VARCHAR","data":[{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR"}]}]') AS series
  FROM gate WHERE reason IS NULL
),
entries AS (
  SELECT response_id, fetched_at, unnest(series) AS entry, generate_subscripts(series, 1) - 1 AS series_index
  FROM parsed
),
flat AS (
  SELECT response_id, fetched_at, series_index, entry.seriesID AS series_id,
         unnest(entry.data) AS obs, generate_subscripts(entry.data, 1) - 1 AS obs_index
  FROM entries
),
observations AS (
  SELECT response_id, fetched_at, series_index, obs_index, series_id,
         obs.year AS year, obs.period AS period, obs.value AS value
  FROM flat
),
usable_obs AS (
  SELECT response_id, fetched_at, series_id,
         make_date(CAST(year AS INTEGER), CAST(substr(period, 2, 2) AS INTEGER), 1) AS period_date,
         CAST(value AS DOUBLE) AS value
  FROM observations
  WHERE series_id IS NOT NULL
    AND regexp_full_match(year, '[0-9]{4}')
    AND regexp_full_match(period, 'M(0[1-9]|1[0-2])')
    AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
),
series_values AS (
  SELECT series_id, period_date, value, fetched_at, response_id FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period_date
                                 ORDER BY fetched_at DESC, response_id DESC, value DESC) AS rn
    FROM usable_obs) WHERE rn = 1
),
unemployment_headline AS (
  SELECT period_date, value AS unemployment_rate, fetched_at
  FROM series_values WHERE series_id = 'LFR00000001'
),
employment_sector AS (
  SELECT v.period_date, v.series_id AS sector_code, coalesce(c.sector_name, v.series_id) AS sector_name,
         v.value AS employment_thousands, v.fetched_at
  FROM series_values v LEFT JOIN series_catalog c ON c.sector_code = v.series_id
  WHERE v.series_id <> 'LFR00000001'
),
usable_quotes AS (
  SELECT DISTINCT fetch_id, fetched_at, ticker, trade_date, close
  FROM quote_landings WHERE close IS NOT NULL AND NOT isnan(close)
),
month_last AS (
  SELECT fetch_id, ticker, period_date, fetched_at, last_trade_date, adj_close FROM (
    SELECT fetch_id, ticker, CAST(last_day(trade_date) AS DATE) AS period_date, fetched_at,
           trade_date AS last_trade_date, close AS adj_close,
           row_number() OVER (PARTITION BY fetch_id, ticker, last_day(trade_date)
                              ORDER BY trade_date DESC, close DESC) AS rn
    FROM usable_quotes) WHERE rn = 1
),
fetch_returns AS (
  SELECT *, adj_close / nullif(lag(adj_close) OVER (PARTITION BY fetch_id, ticker ORDER BY period_date), 0) - 1
            AS monthly_return
  FROM month_last
),
equities_monthly AS (
  SELECT period_date, ticker, adj_close, monthly_return, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, period_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM fetch_returns) WHERE rn = 1
),
index_ticker AS (
  SELECT c.ticker FROM index_candidates c
  WHERE c.ticker IN (SELECT ticker FROM equities_monthly)
  ORDER BY c.rank, c.ticker LIMIT 1
),
bounds AS (
  SELECT 'equities_monthly' AS "table", CAST(date_trunc('month', min(period_date)) AS DATE) AS first_month,
         CAST(date_trunc('month', max(period_date)) AS DATE) AS last_month FROM equities_monthly
  UNION ALL
  SELECT 'unemployment_headline', CAST(date_trunc('month', min(period_date)) AS DATE),
         CAST(date_trunc('month', max(period_date)) AS DATE) FROM unemployment_headline
  UNION ALL
  SELECT 'employment_sector', CAST(date_trunc('month', min(period_date)) AS DATE),
         CAST(date_trunc('month', max(period_date)) AS DATE) FROM employment_sector
),
default_window AS (
  SELECT CASE WHEN count(first_month) = 3 AND max(first_month) <= min(last_month) THEN max(first_month) END AS start_month,
         CASE WHEN count(first_month) = 3 AND max(first_month) <= min(last_month) THEN min(last_month) END AS end_month
  FROM bounds
),
fund_map AS (
  SELECT ticker, universe_id, coalesce(sector_name, 'Factory Output') AS sector_name FROM funds
),
