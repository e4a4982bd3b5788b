"""Transformations from landing tables to marts: name matching, staging, specs, scope filtering and aggregation."""
