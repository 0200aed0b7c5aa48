"""Relational plans over the stored tables: views, analytics, monitoring, ingest jobs."""
