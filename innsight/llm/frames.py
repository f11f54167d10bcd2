"""Helpers shared by the corpus operators: durable intermediate tables, checked broadcasts, row numbers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A table with more rows than this is joined by a shuffle instead of a broadcast.
BROADCAST_ROWS = 200_000
#: One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Spark's setting that deletes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_folder(spark) -> str:
    """The shared folder of `spark.checkpoint.dir`; a new temporary one only where none is set."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="innsight-checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder, so a lost executor loses nothing.

    Whatever follows reads the checkpoint, so the files shuffled on the way to it are deleted at once.
    """
    spark = df.sparkSession
    checkpoint_folder(spark)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        # A new DataFrame, as each keeps the setting that it was made with.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(CLEANUP, before)


def attach(df: DataFrame, small: DataFrame, on: Column, how: str = "left", rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join `small` to `df`: by broadcast if its counted rows are at most `rows`, else by a shuffle.

    `small` should be checkpointed or cheap, as it is counted first. Its rows must be narrow.
    """
    few = small.limit(rows + 1).count() <= rows
    return df.join(F.broadcast(small) if few else small, on, how)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bound(value: Column, f: Callable[[Column], Column]) -> Column:
    """`f(value)` with `value` computed once for each row, however often `f` uses it, also inside lambdas."""
    return F.get(F.transform(F.array(value), f), F.lit(0))


def row_key(*columns: str) -> Column:
    """A 64-bit hash that tells rows apart by `columns`; rows that agree in all of them share it."""
    return F.xxhash64(F.lit(29), *(F.struct(F.col(c)) for c in columns))


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """`df` with `name`: gapless row numbers from 0 within each `group`, in ascending `order`.

    Rows are range-partitioned and sorted, so a group of any size is numbered by many tasks: a row's number
    is its place in its partition plus the rows of its group in earlier partitions. Equal rows may swap.
    """
    tie, place, part = "__tie", "__place", "__part"
    keys = [F.col(group), *map(F.col, order), F.col(tie)]
    spread = df.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = checkpointed(spread.drop(tie)).withColumn(place, F.monotonically_increasing_id())
    placed = placed.withColumn(part, F.shiftrightunsigned(place, 33))
    parts = placed.groupBy(F.col(group).alias("__group"), F.col(part).alias("__in")).agg(
        F.min(place).alias("__first"), F.count("*").alias("__rows")
    )
    before = Window.partitionBy("__group").orderBy("__in").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    joined = attach(placed, parts, F.col(group).eqNullSafe(F.col("__group")) & (F.col(part) == F.col("__in")))
    number = F.col(place) - F.col("__first") + F.col("__before")
    return joined.select(*df.columns, number.alias(name))


def hashed_sample(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """The rows of `df` whose `key` has one of the `rows` lowest hashes of its `group`.

    The limit is found on hashes alone; whole rows are then filtered where they lie. Rows with equal keys
    stay or go together.
    """
    hashed = F.xxhash64(F.lit(11), F.col(key))
    lowest = Window.partitionBy("__group").orderBy("__hash")
    limits = (
        df.select(F.col(group).alias("__group"), hashed.alias("__hash"))
        .withColumn("__rank", F.row_number().over(lowest))
        .where(F.col("__rank") <= rows)
        .groupBy("__group")
        .agg(F.max("__hash").alias("__limit"))
    )
    within = F.col(group).eqNullSafe(F.col("__group")) & (hashed <= F.col("__limit"))
    return attach(df, checkpointed(limits), within, "inner").select(*df.columns)
