"""Generic, table-agnostic DataFrame operations."""
