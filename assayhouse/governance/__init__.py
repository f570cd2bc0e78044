"""Masking, pseudonymization and redaction to protect account numbers from unauthorized readers."""
