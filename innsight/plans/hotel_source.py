"""Where the hotel dimension comes from, and how it is pinned for a run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.schemas import HOTEL_TOPIC
from innsight.sources.topic import read_topic, read_topic_records


@dataclass(frozen=True)
class TopicSource:
    """The hotel topic: a live broker (``bootstrap_servers``) or records exported to files (``snapshot_path``)."""

    bootstrap_servers: str | None = None
    topic: str = HOTEL_TOPIC
    snapshot_path: str | None = None
    snapshot_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Bounded read of the whole topic, earliest to latest offset; an export may hold other topics too."""
        if self.snapshot_path is not None:
            records = read_topic_records(spark, self.snapshot_path, self.snapshot_format)
            return records.where(F.col("topic") == self.topic)
        if self.bootstrap_servers is None:
            raise ValueError("TopicSource needs bootstrap_servers or snapshot_path")
        return read_topic(spark, self.bootstrap_servers, self.topic)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small dimension once and cut its lineage.

    With a checkpoint directory configured on the cluster (``spark.checkpoint.dir``)
    the rows are written there, so lost executors never re-read the source;
    otherwise they are cached in memory and on disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached
