"""Structured Streaming jobs: the drop folder, the change feed and running reports."""
