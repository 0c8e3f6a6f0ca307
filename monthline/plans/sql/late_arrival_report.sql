WITH f AS (SELECT fetch_id, max(fetched_at) AS fa, count(*) AS rows FROM quote_landings GROUP BY fetch_id),
d AS (
  SELECT DISTINCT q.fetch_id, f.fa, q.ticker, q.trade_date, q.close
  FROM quote_landings q JOIN f USING (fetch_id) WHERE q.close IS NOT NULL AND NOT isnan(q.close)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fa, fetch_id) AS k,
         lag(close) OVER (PARTITION BY ticker, trade_date ORDER BY fa, fetch_id) AS prev
  FROM d
)
SELECT f.fetch_id, CAST(f.rows AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.k = 1) AS BIGINT) AS new_days,
       CAST(count(*) FILTER (WHERE r.k > 1) AS BIGINT) AS restated_days,
       CAST(count(*) FILTER (WHERE r.k > 1 AND r.close <> r.prev) AS BIGINT) AS changed_days,
       CAST(count(*) FILTER (WHERE date_trunc('month', r.trade_date) < date_trunc('month', f.fa AT TIME ZONE 'UTC')) AS BIGINT)
         AS closed_month_days
FROM f LEFT JOIN r USING (fetch_id)
GROUP BY f.fetch_id, f.rows
