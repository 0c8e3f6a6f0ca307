SELECT "table", first_month, last_month FROM bounds
