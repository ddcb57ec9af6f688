"""Source data readers and table storage for any file system that Spark supports."""
