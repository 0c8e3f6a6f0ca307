SELECT 'quote_landings:ticker,trade_date' AS "check", CAST(count(*) AS BIGINT) AS keys, CAST(sum(n - 1) AS BIGINT) AS duplicates
FROM (SELECT count(*) AS n FROM quote_landings GROUP BY ticker, trade_date)
UNION ALL
SELECT 'quote_landings:fetch_id,ticker,trade_date', CAST(count(*) AS BIGINT), CAST(sum(n - 1) AS BIGINT)
FROM (SELECT count(*) AS n FROM quote_landings GROUP BY fetch_id, ticker, trade_date)
UNION ALL
SELECT 'price_month_store:ticker,period_date', CAST(count(*) AS BIGINT), CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM price_month_store GROUP BY ticker, period_date)
