"""The hotel topic as a bounded table.

``read_topic`` subscribes to one topic and reads it from the earliest to the
latest offset with Spark's Kafka source (the connector must be on the
classpath).  ``read_topic_records`` reads records already exported from the
topic to files with the same record columns, e.g. a Parquet snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.schemas import TOPIC_RECORD_SCHEMA
from innsight.sources.formats import resolve_format


def topic_reader_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options of a bounded read of one whole topic."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Bounded read of one topic from the earliest offset: one row per record with its metadata."""
    return (
        spark.read.format("kafka")
        .options(**topic_reader_options(bootstrap_servers, topic))
        .load()
        .select(*[f.name for f in TOPIC_RECORD_SCHEMA.fields])
    )


def read_topic_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Topic records exported to files, cast to the record schema a topic read returns."""
    df = spark.read.format(resolve_format(fmt)).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD_SCHEMA.fields])
