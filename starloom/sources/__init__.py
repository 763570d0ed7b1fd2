"""Readers and writers for landing files, Parquet tables, the warehouse and SQL databases."""
