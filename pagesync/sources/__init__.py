"""Table I/O: reading the stored tables, landing responses into the raw log, writing targets."""
