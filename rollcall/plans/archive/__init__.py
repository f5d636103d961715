"""Jobs that load, clean and profile the stored messages and the detail archive."""
