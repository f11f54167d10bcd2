"""Structured Streaming: sinks, drains and versioned tables that batches are merged into."""

from innsight.streaming.sinks import (
    AVAILABLE_NOW,
    append_each_batch,
    append_rows,
    drain,
    print_each_batch,
    replace_each_batch,
)
from innsight.streaming.versions import VersionedTable, combined_rows, merge_each_batch, newest_rows

__all__ = [
    "AVAILABLE_NOW",
    "VersionedTable",
    "append_each_batch",
    "append_rows",
    "combined_rows",
    "drain",
    "merge_each_batch",
    "newest_rows",
    "print_each_batch",
    "replace_each_batch",
]
