"""roadpulse: taxi GPS trajectory analytics on Spark DataFrames and Structured Streaming.

Decodes position messages and trajectory log files, measures distance and speed
between consecutive pings, pairs trip start and end markers, keeps running
statistics per taxi, orders log collections by time, and maintains keyed tables,
a document index and message topics from batch or streaming jobs.
"""

__all__ = ["session"]
