WITH c AS (
  SELECT ticker, trade_date, fetched_at, arg_max(close, fetch_id) AS close FROM usable_quotes GROUP BY 1, 2, 3
), p AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at) AS before FROM c
)
SELECT ticker, trade_date, close, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at) AS valid_to
FROM p WHERE before IS NULL OR before <> close
