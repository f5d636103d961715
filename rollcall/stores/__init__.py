"""Output sinks. Every store is idempotent: replaying a batch does not create duplicates."""
