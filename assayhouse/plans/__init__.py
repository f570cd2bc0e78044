"""Batch jobs that create, load and rebuild the warehouse tables."""
