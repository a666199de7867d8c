"""I/O for storage, the catalog and stream producers."""
