"""Models fitted to transaction data: limits, forecasts, segments and scores."""
