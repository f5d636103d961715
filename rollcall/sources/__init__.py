"""Data sources: the raw feed, the message topic and the stored tables."""
