"""Readers and writers: Parquet tables, CSV and JSON files, id files and relational databases."""
