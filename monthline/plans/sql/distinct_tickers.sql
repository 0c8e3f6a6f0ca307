SELECT ticker, CAST(row_number() OVER (ORDER BY ticker COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT ticker FROM equities_monthly)
