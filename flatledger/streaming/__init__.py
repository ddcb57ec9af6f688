"""Structured Streaming versions of the jobs, for inputs that arrive throughout the day.

Each module provides a function that builds a writer from a streaming DataFrame, and a job that
replays a stored table through that writer. The caller chooses the trigger and starts the writer.
Watermarks are not used: sales can be published years late, and none may be dropped.
"""
