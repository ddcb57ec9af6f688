"""The star schema on top of the main table: a cleaned view, three dimensions and one fact table."""
