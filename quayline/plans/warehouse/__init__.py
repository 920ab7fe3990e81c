"""Generic warehouse jobs: key-based replication, SQL over named tables and data quality checks."""
