"""Put the rows of a table into weighted shards by rendezvous hashing of a stable key.

Every shard draws a score for every key from a hash of both, and the best score wins. The choice depends on
the key and the shards alone, so adding a shard moves only the rows that the new shard wins, and removing one
moves only its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.frames import numbered


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (from 0) of `key` among shards that should receive rows in proportion to `weights`.

    The score of a shard is -ln(u) / weight with u uniform in (0, 1) from a hash of key and shard number; the
    lowest score wins, which happens with probability weight / sum of weights. A shard of weight 0 gets
    nothing. NULL keys hash like any one key and meet in one shard. Raises ValueError without a positive weight.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("shards need weights of 0 or more, at least one above 0")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        return -F.log((bits + 0.5) / float(2**53)) / weight

    drawn = [F.struct(score(i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    return (drawn[0] if len(drawn) == 1 else F.least(*drawn)).getField("shard")


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Shard and place of every row of `docs`: `doc_id`, `size`, `text_crc32`, `shard`, `slot`, `grown_shard`.

    `size` is the UTF-8 length of the text plus 1, so that a row without text still counts; `slot` numbers
    the rows of a shard from 0 in order of id; `grown_shard` is the shard with one more shard of weight 1.
    Rows with equal ids share a shard and get slots of their own. Only ids, sizes and checksums are shuffled.
    """
    weights = list(weights or [1.0] * shards)
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(id_column), weights).alias("shard"),
        rendezvous_shard(F.col(id_column), [*weights, 1.0]).alias("grown_shard"),
    )
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
