SELECT ticker, period_date, CAST(count(DISTINCT fetch_id) AS BIGINT) AS n_fetches,
       arg_min(adj_close, (fetched_at, fetch_id)) AS first_close,
       arg_max(adj_close, (fetched_at, fetch_id)) AS latest_close,
       min(adj_close) AS min_close, max(adj_close) AS max_close, min(adj_close) <> max(adj_close) AS revised
FROM month_last GROUP BY 1, 2
