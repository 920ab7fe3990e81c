"""Ingestion of name lists from downloaded CSV files into the lookup table."""
