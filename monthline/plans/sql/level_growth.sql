SELECT sector_code, period_date, employment_thousands,
       employment_thousands / nullif(lag(employment_thousands) OVER (PARTITION BY sector_code ORDER BY period_date), 0) - 1
         AS emp_pct_change
FROM employment_sector
