SELECT 'quote_landings' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(9 AS INTEGER) AS columns,
       ['fetch_id', 'fetched_at', 'ticker', 'trade_date', 'open', 'high', 'low', 'close', 'volume'] AS column_names
FROM quote_landings
UNION ALL
SELECT 'stat_responses', count(*), 6,
       ['response_id', 'fetched_at', 'start_year', 'end_year', 'series_requested', 'body'] FROM stat_responses
UNION ALL
SELECT 'series_catalog', count(*), 2, ['sector_code', 'sector_name'] FROM series_catalog
UNION ALL
SELECT 'funds', count(*), 4, ['ticker', 'universe_id', 'position', 'sector_name'] FROM funds
UNION ALL
SELECT 'index_candidates', count(*), 2, ['rank', 'ticker'] FROM index_candidates
UNION ALL
SELECT 'price_month_store', count(*), 5,
       ['period_date', 'ticker', 'adj_close', 'monthly_return', 'fetched_at'] FROM price_month_store
