"""The archive of item documents and audits of their structured data."""
