"""Dashboard queries: average prices by flat type, lease and location, with optional filters."""
