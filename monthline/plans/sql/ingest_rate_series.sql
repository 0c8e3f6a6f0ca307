SELECT period_date, unemployment_rate, fetched_at FROM unemployment_headline
