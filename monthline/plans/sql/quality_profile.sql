WITH per AS (
  SELECT ticker, count(*) AS n, count(*) FILTER (WHERE monthly_return IS NULL) AS nulls FROM equities_monthly GROUP BY ticker
), dup AS (SELECT count(*) - 1 AS d FROM equities_monthly GROUP BY ticker, period_date)
SELECT CAST((SELECT count(*) FROM equities_monthly) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM per) AS BIGINT) AS n_tickers,
       (SELECT min(period_date) FROM equities_monthly) AS first_date,
       (SELECT max(period_date) FROM equities_monthly) AS last_date,
       CAST((SELECT coalesce(sum(d), 0) FROM dup) AS BIGINT) AS duplicate_keys,
       CAST((SELECT coalesce(sum(nulls), 0) FROM per) AS BIGINT) AS null_returns,
       CAST((SELECT count(*) FROM per WHERE nulls <> 1) AS BIGINT) AS tickers_not_one_null,
       (SELECT coalesce(sum(d), 0) FROM dup) = 0 AS dates_ordered
