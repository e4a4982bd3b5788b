"""Registry-to-catalog matching maintenance: find unmatched records, diagnose the causes and suggest fixes."""
