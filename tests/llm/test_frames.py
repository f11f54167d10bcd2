"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from innsight.llm.frames import CLEANUP, checkpointed


def shuffle_files(spark) -> set[str]:
    """Data files of shuffles that this session's executor holds."""
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {str(f) for d in manager.localDirs() for f in Path(str(d)).glob("*/shuffle_*.data")}


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP)
    rows = spark.range(20_000).groupBy((F.col("id") % 5000).alias("k")).agg(F.sum("id").alias("total"))
    kept = checkpointed(rows)
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(CLEANUP) == setting
    # Both the checkpoint and the DataFrame it was made from can still be read.
    assert kept.agg(F.sum("total")).first()[0] == rows.agg(F.sum("total")).first()[0] == sum(range(20_000))
