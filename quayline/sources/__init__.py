"""Sources and sinks: raw datasets, published tables, files, URLs and databases."""
