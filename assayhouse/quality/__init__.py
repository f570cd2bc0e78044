"""Data quality rules, monitors and reconciliation checks."""
