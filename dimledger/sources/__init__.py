"""Data sources and sinks for tables and batches."""
