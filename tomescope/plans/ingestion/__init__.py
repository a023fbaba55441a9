"""Ingestion of search hits and responses into the raw listings table."""
