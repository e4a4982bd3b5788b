"""Generic DataFrame operators with no vehicle-specific logic."""
