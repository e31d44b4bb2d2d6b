"""Structured Streaming jobs over landing folders of app events and raw log lines."""
