"""Spark jobs that load investment fund holdings and track changes over time."""
