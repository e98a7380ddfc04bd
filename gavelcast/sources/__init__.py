"""Data sources and sinks: Parquet directories, relational databases and versioned tables."""
