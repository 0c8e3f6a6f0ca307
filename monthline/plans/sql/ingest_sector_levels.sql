SELECT period_date, sector_code, sector_name, employment_thousands, fetched_at FROM employment_sector
