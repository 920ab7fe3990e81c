"""Load jobs and reports, with one package per domain."""
