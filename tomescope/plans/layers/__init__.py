"""Transformation layers from raw listings to the fact table."""
