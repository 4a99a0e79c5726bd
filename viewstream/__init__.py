"""Page-view analytics on Spark.

Decodes page-view messages from a topic, archives them in tables partitioned by
day and hour, counts views per postcode in event-time windows, keeps the
archives in shape and derives rates from monitoring samples. Every job is a
plain ``DataFrame -> DataFrame`` function, so the same transform runs in batch
and in Structured Streaming.
"""

__all__ = ["schemas", "session", "tables"]
