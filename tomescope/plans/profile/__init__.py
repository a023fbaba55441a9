"""Data profiling for the fact table."""
