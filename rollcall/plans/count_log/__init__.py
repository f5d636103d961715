"""Reporting, audit and rebuild jobs for the count log."""
