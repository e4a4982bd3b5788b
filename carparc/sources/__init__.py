"""Readers and writers: dump files, zip archives, catalog JSON, the alias list and stored tables."""
