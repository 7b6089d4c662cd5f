"""Structured Streaming jobs: per-taxi state that survives restarts, and keyed outputs."""
