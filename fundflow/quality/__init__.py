"""Read-only data quality checks that validate input before loading and snapshots afterwards."""
