SELECT * FROM ${hourly_totals} ORDER BY hour_window, transaction_type LIMIT 20
