"""Streaming and batch analytics on a feed of event RSVPs, built on PySpark."""

__version__ = "0.1.0"
