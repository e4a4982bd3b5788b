"""Jobs that write tables: loads, mart builds, refreshes and the monthly run."""
