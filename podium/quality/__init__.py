"""Read-only data quality checks for delivered files, delivered rows and warehouse tables."""
