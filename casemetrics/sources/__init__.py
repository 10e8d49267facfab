"""Readers and writers: the input tables, raw CSV export lines, and Parquet sinks."""
