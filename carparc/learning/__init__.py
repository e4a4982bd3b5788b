"""Spark ML models that impute attributes missing from the registry and catalog."""
