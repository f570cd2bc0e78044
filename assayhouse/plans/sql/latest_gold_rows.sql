SELECT (row_number() OVER (ORDER BY hour_window DESC, transaction_type))::INTEGER AS row_position, *
FROM ${hourly_totals}
QUALIFY row_position <= 10
