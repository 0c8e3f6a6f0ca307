SELECT start_month, end_month FROM default_window
