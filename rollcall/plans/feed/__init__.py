"""Monitoring for the raw feed and the topic: incoming messages, data loss and latency."""
