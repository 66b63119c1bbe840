"""Readers: Parquet tables by name, and landing CSV files held as raw lines."""
