"""Readers and writers: stored tables, landed feed pages, the HTTP feed, JSON export."""
