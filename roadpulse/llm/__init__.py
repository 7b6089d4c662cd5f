"""Operators for preparing text corpora at scale: deduplication, filtering, archives and token output."""
