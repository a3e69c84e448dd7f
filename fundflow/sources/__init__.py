"""Data sources and sinks: files, tables, HTTP and SQL databases."""
