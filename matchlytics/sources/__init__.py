"""Readers for the league's tables: Parquet tables, raw CSV files and catalog tables."""
