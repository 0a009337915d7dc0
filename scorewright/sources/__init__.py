"""Table I/O: Parquet folders, the versioned store, and CSV import and export."""
