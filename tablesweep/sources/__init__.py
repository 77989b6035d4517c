"""Data access and storage: input tables, scratch space and persisted results."""
