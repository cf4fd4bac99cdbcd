"""I/O for source tables, CSV feeds, job outputs and shared intermediate storage."""
