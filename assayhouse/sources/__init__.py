"""Data sources and storage: inputs, feeds, tables and scratch space."""
