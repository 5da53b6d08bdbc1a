"""Structured Streaming jobs. Each monitors folders for new files and can be stopped and restarted at any time."""
