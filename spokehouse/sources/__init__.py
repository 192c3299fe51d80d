"""I/O for source tables, drop folders, file formats and stored tables."""
