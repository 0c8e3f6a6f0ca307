SELECT CAST(date_trunc('month', period_date) AS DATE) AS ym, sector_name,
       avg(employment_thousands) AS employment_thousands
FROM employment_sector GROUP BY 1, 2
