SELECT f.universe_id, f.ticker, f.position,
       CAST(row_number() OVER (PARTITION BY f.universe_id ORDER BY f.position, f.ticker) AS INTEGER) AS display_rank,
       (SELECT ticker FROM index_ticker) AS index_ticker
FROM funds f WHERE f.ticker IN (SELECT ticker FROM equities_monthly)
