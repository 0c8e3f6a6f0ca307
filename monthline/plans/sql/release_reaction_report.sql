WITH newest AS (
  SELECT ticker, max((fetched_at, fetch_id)) AS f FROM quote_landings GROUP BY 1
), c AS (
  SELECT q.ticker, q.trade_date, q.close FROM usable_quotes q JOIN newest n ON n.ticker = q.ticker AND (q.fetched_at, q.fetch_id) = n.f
), rel AS (
  SELECT CAST(released_at AT TIME ZONE 'UTC' AS DATE) AS day, max(reference_month) AS month
  FROM stat_releases WHERE released_at IS NOT NULL GROUP BY released_at
), change AS (
  SELECT r.day, a.unemployment_rate - b.unemployment_rate AS rate_change
  FROM rel r JOIN unemployment_headline a ON a.period_date = r.month
  JOIN unemployment_headline b ON b.period_date = CAST(r.month - INTERVAL 1 MONTH AS DATE)
), after AS (
  SELECT t.ticker, r.day, r.rate_change, min(c.trade_date) FILTER (WHERE c.trade_date >= r.day) AS d1,
         max(c.trade_date) FILTER (WHERE c.trade_date < r.day) AS d0
  FROM newest t CROSS JOIN (SELECT DISTINCT * FROM change) r JOIN c ON c.ticker = t.ticker GROUP BY 1, 2, 3
), events AS (
  SELECT a.ticker, a.rate_change, x.close / nullif(y.close, 0) - 1 AS reaction
  FROM after a JOIN change r ON r.day = a.day AND r.rate_change = a.rate_change
  JOIN c x ON x.ticker = a.ticker AND x.trade_date = a.d1 JOIN c y ON y.ticker = a.ticker AND y.trade_date = a.d0
  WHERE y.close <> 0
), e AS (
  SELECT ticker, count(*) AS n, avg(abs(reaction)) AS release_move,
         CASE WHEN count(*) >= 3 AND min(reaction) < max(reaction) AND min(rate_change) < max(rate_change)
              THEN corr(reaction, rate_change) END AS corr
  FROM events GROUP BY 1
), u AS (
  SELECT ticker, avg(abs(m)) AS usual_move FROM (
    SELECT ticker, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS m FROM c) GROUP BY 1
)
SELECT n.ticker, coalesce(e.n, 0) AS n_events, e.corr, e.release_move, u.usual_move
FROM newest n LEFT JOIN e ON e.ticker = n.ticker LEFT JOIN u ON u.ticker = n.ticker
