"""Readers and writers for delimited text, JSON lines, Parquet and JDBC."""
