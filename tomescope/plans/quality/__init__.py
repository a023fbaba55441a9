"""Data quality checks and row count reconciliation."""
