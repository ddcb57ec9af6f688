"""Market analysis beyond the dashboard: distributions, trends, indices and rankings."""
