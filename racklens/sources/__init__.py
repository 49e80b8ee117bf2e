"""Readers and writers: input tables, Parquet tables, CSV files and relational databases."""
