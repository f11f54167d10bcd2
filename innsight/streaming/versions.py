"""Tables that are replaced as a whole and can be read at any time.

A table folder holds one place more than the versions it keeps.  A new version
is written into the place that no kept version uses, and becomes current only
when a one-row record of it is written last.  A reader therefore sees the
version before or the new one, never a part, and a write that was interrupted
is simply written again.  Storage stays the same however often the table is
replaced.

One writer at a time is expected; readers may be many.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from innsight.streaming.sinks import AVAILABLE_NOW, stream_writer

RECORD_SCHEMA = "version long, place string, source string, batch long"


@dataclass(frozen=True)
class VersionedTable:
    """A folder with the last ``keep`` versions of a table, or all of them if ``keep`` is None.

    A reader has time until ``keep`` newer versions are complete and the next
    one begins; keep more versions for slow readers.
    """

    path: str
    keep: int | None = 1

    def versions(self, spark: SparkSession) -> list[Row]:
        """The kept versions, oldest first: number, place, and the source and batch they came from."""
        reader = spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
        try:
            records = reader.json(f"{self.path}/versions").collect()  # one short row per kept version
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(records, key=lambda r: r.version)[-self.keep if self.keep else 0 :]

    def latest(self, spark: SparkSession) -> Row | None:
        """The current version, or None before the first."""
        return (self.versions(spark) or [None])[-1]

    def read(self, spark: SparkSession, version: int | None = None, schema: str | None = None) -> DataFrame:
        """The current version, or the one with the given number; ``schema`` is needed if partitioned and maybe empty."""
        found = [v for v in self.versions(spark) if version in (None, v.version)]
        if not found:
            raise ValueError(f"{self.path} has no version {'yet' if version is None else version}")
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(f"{self.path}/{found[-1].place}")

    def publish(self, table: DataFrame, source: str = "", batch: int = 0, partition_by: Sequence[str] = ()) -> int:
        """Write ``table`` as the next version and return its number.

        ``table`` may be computed from the current version.  ``source`` and
        ``batch`` are kept with the version, to recognise input that it
        already holds.
        """
        spark = table.sparkSession
        last = self.latest(spark)
        number = last.version + 1 if last else 1
        place = number if self.keep is None else number % (self.keep + 1)
        table.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path}/tables/{place}")
        record = spark.range(1).select(
            F.lit(number).alias("version"), F.lit(f"tables/{place}").alias("place"), F.lit(source).alias("source"), F.lit(batch).alias("batch")
        )
        record.write.mode("overwrite").json(f"{self.path}/versions/{place}")
        return number


def newest_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: a changed row replaces the stored row with the same keys; other rows stay."""

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        values = [c for c in changes.columns if c not in keys]
        old, new = (df.select(*keys, F.struct(*values).alias("row")) for df in (stored, changes))
        same = [old[k].eqNullSafe(new[k]) for k in keys]
        row = F.coalesce(new["row"], old["row"])
        picked = [F.when(new["row"].isNotNull(), new[k]).otherwise(old[k]).alias(k) for k in keys]
        joined = old.join(new, same, "full_outer").select(*picked, row.alias("row"))
        return joined.select(*[F.col("row")[c].alias(c) if c in values else F.col(c) for c in changes.columns])

    return merge


def combined_rows(keys: Sequence[str], **totals: Column) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: rows with the same keys become one, each value combined by its aggregate in ``totals``."""

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return stored.unionByName(changes).groupBy(*keys).agg(*[total.alias(name) for name, total in totals.items()])

    return merge


def merge_each_batch(
    df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    compare: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    write_first: Callable[[DataFrame, str, int], None] | None = None,
    starts_anew: bool = False,
    output_mode: str = "update",
    trigger: dict | None = AVAILABLE_NOW,
    name: str | None = None,
) -> StreamingQuery:
    """Merge the rows of each micro-batch into ``table`` by the given rule.

    ``prepare`` turns a batch into one row per key first.  ``compare`` does
    so with the rows of all earlier batches at hand: it gets both, read from
    files that are kept in the checkpoint folder.  Every version
    notes the query and batch that made it, so a batch that is repeated after
    a failure changes nothing.  ``write_first`` may store other rows of the
    batch before that; it gets the ids of the query and the batch and must
    overwrite what an earlier attempt at the same batch wrote.

    With ``starts_anew`` the first batch of a query with a new checkpoint
    replaces the table.  Rules that add up need this: such a query reads all
    files again and would count them twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last = table.latest(spark)
        if last and last.source == query and last.batch >= batch_id:
            batch.write.format("noop").mode("overwrite").save()  # renews the query's own state, if it has any
            return
        anew = starts_anew and last is not None and last.source != query
        if anew and batch_id > 0:
            raise ValueError(f"{table.path} was written by another query since this one began")
        if write_first:
            batch = batch.persist()
            write_first(batch, query, batch_id)
        if compare:
            history = f"{checkpoint}/history"
            batch.write.mode("overwrite").parquet(f"{history}/batch={batch_id}")
            kept = spark.read.schema(StructType([*batch.schema, StructField("batch", LongType())])).parquet(history)
            now, before = (kept.where(rows).drop("batch") for rows in (F.col("batch") == batch_id, F.col("batch") < batch_id))
            changes = compare(now, before)
        else:
            changes = prepare(batch) if prepare else batch
        table.publish(changes if last is None or anew else merge(table.read(spark), changes), query, batch_id)
        if write_first:
            batch.unpersist()

    return stream_writer(df, checkpoint, output_mode, trigger, name).foreachBatch(write).start()
