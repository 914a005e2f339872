"""I/O for files, catalog tables, the external database and shared storage."""
