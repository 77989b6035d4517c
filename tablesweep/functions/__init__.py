"""Column expressions for table names, storage paths, timestamps and grouping keys."""
