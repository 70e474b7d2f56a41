"""Operators for preparing text corpora: counting, searching, deduplicating, filtering and mixing documents."""
