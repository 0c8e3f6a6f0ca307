WITH r AS (
  SELECT ticker, CAST(date_trunc('month', period_date) AS DATE) AS ym, monthly_return FROM equities_monthly
), h AS (
  SELECT r.*, f.universe_id, f.position, coalesce(f.sector_name, 'Factory Output') AS sector_name FROM r JOIN funds f USING (ticker)
), u AS (
  SELECT universe_id, ym, avg(monthly_return) AS universe_return,
         (SELECT max(reference_month) FROM stat_releases
          WHERE released_at < CAST(h.ym AS TIMESTAMP) AT TIME ZONE 'UTC') AS signal_month
  FROM h GROUP BY 1, 2
), s AS (
  SELECT sector_name, CAST(date_trunc('month', period_date) AS DATE) AS ym, avg(employment_thousands) AS jobs
  FROM employment_sector GROUP BY 1, 2
), candidates AS (
  SELECT u.universe_id, u.ym, h.ticker, a.jobs / b.jobs - 1 AS growth,
         row_number() OVER (PARTITION BY u.universe_id, u.ym ORDER BY a.jobs / b.jobs - 1 DESC, h.position, h.ticker) AS place
  FROM u JOIN h ON h.universe_id = u.universe_id AND h.ym = CAST(u.ym - INTERVAL 1 MONTH AS DATE)
  JOIN s a ON a.sector_name = h.sector_name AND a.ym = u.signal_month
  JOIN s b ON b.sector_name = h.sector_name AND b.ym = CAST(u.signal_month - INTERVAL 12 MONTH AS DATE) AND b.jobs <> 0
)
SELECT u.universe_id, u.ym, u.signal_month, c.ticker, c.growth, own.monthly_return AS fund_return, u.universe_return,
       idx.monthly_return AS index_return
FROM u LEFT JOIN candidates c ON c.universe_id = u.universe_id AND c.ym = u.ym AND c.place = 1
LEFT JOIN r own ON own.ticker = c.ticker AND own.ym = u.ym
LEFT JOIN r idx ON idx.ticker = (SELECT ticker FROM index_ticker) AND idx.ym = u.ym
