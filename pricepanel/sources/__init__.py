"""Readers and writers for price data: input tables, download folders, CSV files and Parquet panels."""
