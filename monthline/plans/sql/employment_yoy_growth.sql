SELECT a.sector_code, a.sector_name, a.period_date, a.employment_thousands,
       a.employment_thousands / nullif(b.employment_thousands, 0) - 1 AS yoy_growth
FROM employment_sector a
LEFT JOIN employment_sector b
  ON b.sector_code = a.sector_code AND b.period_date = CAST(a.period_date - INTERVAL 12 MONTH AS DATE)
