SELECT 'equities_monthly' AS store, row_number() OVER (ORDER BY period_date NULLS LAST, ticker NULLS LAST) AS position,
       ticker AS series_key, period_date, adj_close AS value FROM equities_monthly
UNION ALL
SELECT 'unemployment_headline', row_number() OVER (ORDER BY period_date), 'LFR00000001', period_date, unemployment_rate
FROM unemployment_headline
UNION ALL
SELECT 'employment_sector', row_number() OVER (ORDER BY sector_name NULLS LAST, period_date, sector_code), sector_code,
       period_date, employment_thousands FROM employment_sector
