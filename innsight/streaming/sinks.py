"""Streaming sinks for stay reports and classified rows.

Every writer takes an explicit output path and its own checkpoint path, so a
restarted query resumes from its committed offsets and state.  Per-batch
writers are idempotent for a given batch id: a micro-batch replayed after a
failure rewrites the same output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from innsight.sources.formats import resolve_format

AVAILABLE_NOW = {"availableNow": True}


def stream_writer(df: DataFrame, checkpoint: str, output_mode: str, trigger: dict | None, name: str | None):
    """A stream writer with its checkpoint, output mode and trigger set; the sink is still to choose."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w


def replace_each_batch(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "complete",
    fmt: str = "parquet",
    trigger: dict | None = AVAILABLE_NOW,
    name: str | None = None,
) -> StreamingQuery:
    """Replace the folder at ``path`` with each micro-batch's rows.

    In ``complete`` mode every batch carries the whole result, so the folder
    always holds the full report.  In ``update`` mode a batch carries only the
    keys it changed, so the folder keeps just the hotels touched by the last
    batch.

    A batch is computed in full before the folder is touched, so one that
    fails leaves the previous report readable; only while the finished rows
    are written is the folder incomplete.
    """
    out_fmt = resolve_format(fmt)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            rows.count()
            rows.write.format(out_fmt).mode("overwrite").save(path)
        finally:
            rows.unpersist()

    return stream_writer(df, checkpoint, output_mode, trigger, name).foreachBatch(write).start()


def append_each_batch(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    fmt: str = "parquet",
    trigger: dict | None = AVAILABLE_NOW,
    name: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Keep every micro-batch's rows, each batch in its own ``batch_id=N`` partition folder.

    A replayed batch overwrites its own folder, so nothing is written twice.
    ``transform`` is applied to each batch before writing.
    """
    out_fmt = resolve_format(fmt)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.format(out_fmt).mode("overwrite").save(f"{path}/batch_id={batch_id}")

    return stream_writer(df, checkpoint, output_mode, trigger, name).foreachBatch(write).start()


def append_rows(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = AVAILABLE_NOW,
    name: str | None = None,
) -> StreamingQuery:
    """Append a row stream to files; the file sink's log makes each row land exactly once."""
    w = stream_writer(df, checkpoint, "append", trigger, name)
    return w.format(resolve_format(fmt)).option("path", path).start()


def print_each_batch(
    df: DataFrame,
    checkpoint: str,
    num_rows: int = 20,
    output_mode: str = "update",
    trigger: dict | None = AVAILABLE_NOW,
    name: str | None = None,
    record_path: str | None = None,
) -> StreamingQuery:
    """Print the rows each micro-batch changes to the console, at most ``num_rows`` per batch.

    Only ``num_rows`` rows of a batch ever reach the driver.  With
    ``record_path`` the printed rows are also kept, per batch, in
    ``batch_id=N`` folders, so what was shown can be audited later.
    """
    if record_path is None:
        w = stream_writer(df, checkpoint, output_mode, trigger, name)
        return w.format("console").option("numRows", num_rows).option("truncate", "false").start()

    def show(batch: DataFrame, batch_id: int) -> None:
        shown = batch.limit(num_rows).persist()
        try:
            print(f"Batch: {batch_id}")
            shown.show(num_rows, truncate=False)
            shown.write.mode("overwrite").parquet(f"{record_path}/batch_id={batch_id}")
        finally:
            shown.unpersist()

    return stream_writer(df, checkpoint, output_mode, trigger, name).foreachBatch(show).start()


def drain(query: StreamingQuery, stops_by_itself: bool = True) -> StreamingQuery:
    """Block until the query has processed all available input and stopped.

    A query started with an ``availableNow`` trigger stops by itself once the
    input present at its start is processed; a continuously triggered query is
    drained with ``processAllAvailable`` and then stopped.  A failure inside
    the query is raised here.
    """
    if stops_by_itself:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query
