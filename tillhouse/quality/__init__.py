"""Data quality checks and reconciliations. Each returns the issues it finds without modifying any table."""
