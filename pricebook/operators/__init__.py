"""Ingest operators: decoding, typing, validation, deduplication, merge, membership, ledger."""
