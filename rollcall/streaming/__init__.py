"""Structured Streaming jobs. Each can run on a trigger interval or process a backlog and stop."""
