"""Data quality checks for published records that permissive loading accepts, drops or duplicates."""
