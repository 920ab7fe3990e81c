"""Column expressions: dates, numbers, templates and delimited text."""
