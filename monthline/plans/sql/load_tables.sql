WITH b AS (SELECT * FROM equities_monthly),
prices AS (
  SELECT
    CAST((SELECT count(*) FROM b) AS BIGINT) AS rows_read,
    CAST(0 AS BIGINT) AS rows_dropped,
    CAST((SELECT count(*) FROM b WHERE NOT EXISTS (
           SELECT 1 FROM price_month_store t WHERE t.ticker = b.ticker AND t.period_date = b.period_date)) AS BIGINT) AS rows_inserted,
    CAST((SELECT count(*) FROM b JOIN price_month_store t ON t.ticker = b.ticker AND t.period_date = b.period_date
          WHERE t.fetched_at <= b.fetched_at) AS BIGINT) AS rows_updated,
    CAST((SELECT count(*) FROM (SELECT ticker, period_date FROM price_month_store
                                UNION SELECT ticker, period_date FROM b)) AS BIGINT) AS rows_after
)
SELECT 'equities_monthly' AS "table", rows_read, rows_dropped, rows_inserted, rows_updated, rows_after FROM prices
UNION ALL
SELECT 'unemployment_headline', count(*), 0, count(*), 0, count(*) FROM unemployment_headline
UNION ALL
SELECT 'employment_sector', count(*), 0, count(*), 0, count(*) FROM employment_sector
