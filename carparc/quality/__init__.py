"""Data quality tests, coverage metrics and delivery checks."""
