"""Weather forecast pipelines: API requests, history loads and reports."""
