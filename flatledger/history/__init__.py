"""Track changes to the source data over time, which the insert-only main table does not record."""
