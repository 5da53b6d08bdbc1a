"""Data sources and sinks: CSV feeds, Parquet datasets, verified writes and versioned tables."""
