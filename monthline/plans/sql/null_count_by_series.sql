WITH per AS (
  SELECT ticker, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE monthly_return IS NULL) AS BIGINT) AS null_returns,
         arg_min(monthly_return IS NULL, period_date) AS first_month_null
  FROM equities_monthly GROUP BY ticker
)
SELECT ticker, rows, null_returns, first_month_null, null_returns = 1 AND first_month_null AS as_expected FROM per
UNION ALL
SELECT NULL, CAST(sum(rows) AS BIGINT), CAST(sum(null_returns) AS BIGINT), NULL, NULL FROM per
