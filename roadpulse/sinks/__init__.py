"""Outputs: keyed tables with upsert, the trip document index, message topics and the console."""
