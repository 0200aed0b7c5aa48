"""Preparation of text corpora: quality, toxicity, language, duplicates,
contamination, secrets, token counts, mixing and sharding of documents."""
