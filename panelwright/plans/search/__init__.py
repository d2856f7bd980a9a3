"""Search behaviour reports: volume, brand shares, demographic profiles and data quality checks."""
