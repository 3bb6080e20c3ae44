"""Trend analytics on Spark.

Finds what is trending in streams and archives of social posts: hashtag and
mention extraction from nested post JSON, sliding, tumbling and all-time
counts, per-window top lists, archive replay and repair of stored counts, and
per-entity time-series queries.  Batch jobs and Structured Streaming jobs share
the same DataFrame operators.
"""

__version__ = "0.1.0"
