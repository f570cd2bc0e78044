"""Analytics reports built on the cleaned transactions."""
