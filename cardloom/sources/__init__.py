"""Readers and writers for Parquet, CSV and JSON tables, versioned tables and file stores."""
