"""Publishing a streaming sink's new partitions to the catalog as they commit."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from viewstream.sinks.files import publish_partitions


class PartitionPublisher(StreamingQueryListener):
    """Adds newly committed partitions of ``table`` after each batch of one query.

    A progress event is posted after the batch's commit, so readers of the
    table see a new hour's partition as soon as its first files are
    committed, without waiting for the hour to end.
    """

    def __init__(self, spark: SparkSession, table: str, query_id: str | None = None):
        self.spark = spark
        self.table = table
        self.query_id = query_id

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        progress = event.progress
        if self.query_id is not None and str(progress.id) != self.query_id:
            return
        if progress.numInputRows > 0:
            publish_partitions(self.spark, self.table)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        if self.query_id is None or str(event.id) == self.query_id:
            publish_partitions(self.spark, self.table)
