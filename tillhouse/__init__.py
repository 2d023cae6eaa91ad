"""A payments and wallet warehouse on PySpark: loads, data quality checks, reports, streaming jobs and risk models."""
