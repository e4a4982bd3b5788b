"""Analytical reports built on the marts."""
