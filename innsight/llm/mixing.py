"""Mix the sources of a corpus to target weights.

Every document gets a random key from a hash. Within each source the documents stand in the order of their
keys; prefix sums of their word counts, first over ranges of keys and then inside the one range that holds
the cut, give the key at which the source's budget is spent. A source whose budget exceeds its size is
repeated in whole passes first. Only one row per source and key range is ever gathered, so a source holding
most of the corpus is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.frames import attach, checkpointed, word_count

#: Where a word ends: between a word's last character and the white space after it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
#: Bits of a key that name its range: 4096 ranges for each source.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source, from `sizes` (source, source_size).

    Sources in code-point order, NULL last, take the `weights` in turn and share `share` times all words. A
    target stops at `most` times its source's size and the excess goes to the others by weight. The fixed
    point of that sharing is min(cap, level * weight); the level is the largest of the levels found by
    filling the sources in order of cap / weight. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    weighted = weighted.withColumn("cap", F.col("source_size") * float(most))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(share)
    levels = weighted.withColumn("level", (budget - filled) / left)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """What the mix takes of each row of `docs`: one row per input row.

    Returns `document` (a struct of all input columns, so no name can clash), `size` (words), `source_size`,
    `target` (words wanted of its source), `taken` (words taken, repeats counted), `passes` (whole copies)
    and `part` (words of one more copy, cut where the budget ends; 0 for none).

    A NULL source is a source of its own, after all others. NULL and empty texts have size 0 and take
    nothing. Rows that agree in id and text have the same key and share a cut evenly, so reruns agree
    however the rows are partitioned. An empty table gives an empty result.
    """
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
        F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("key"),
    ).withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = checkpointed(keyed.groupBy("source", "range").agg(F.sum("size").alias("words")))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    )
    targets = checkpointed(targets)

    so_far = Window.partitionBy("source").orderBy("range")
    cut_range = (
        ranges.withColumn("until", F.sum("words").over(so_far))
        .join(targets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("words") <= F.col("rest")))
        .select("of", F.col("range").alias("cut_range"), (F.col("rest") - F.col("until") + F.col("words")).alias("rest"))
    )
    at_cut = attach(
        keyed.select("source", "range", "key", "size"),
        checkpointed(cut_range),
        F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")),
        "inner",
    )
    by_key = at_cut.groupBy("of", "rest", "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    cuts = (
        by_key.withColumn("until", F.sum("words").over(Window.partitionBy("of").orderBy("key")))
        .where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("words") <= F.col("rest")))
        .select(
            F.col("of").alias("cut_of"),
            F.col("key").alias("cut_key"),
            F.floor((F.col("rest") - F.col("until") + F.col("words")) / F.col("rows")).alias("cut_part"),
        )
    )
    budget = targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "passes", "cut_key", "cut_part",
        (F.col("rest") >= F.col("source_size")).alias("whole"),
    )
    part = (
        F.when(F.col("whole") | (F.col("key") < F.col("cut_key")), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.col("cut_part"))
        .otherwise(0)
    )
    return attach(keyed, checkpointed(budget), F.col("source").eqNullSafe(F.col("of"))).select(
        "document", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + part).alias("taken"), "passes", part.alias("part"),
    )


def mixed_rows(mix: DataFrame, text_column: str = "text") -> DataFrame:
    """The mixed corpus itself: each row of `mix_sources` as often as the mix takes it, with its columns.

    The one document of a source that its budget cuts keeps its first `part` words in the last copy; a
    document without words is left out, as the mix takes nothing of it.
    """
    names = mix.schema["document"].dataType.names
    whole = F.array_repeat("size", F.col("passes").cast("int"))
    last = F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<bigint>"))
    text = F.col("document").getField(text_column)
    first_words = F.array_join(F.slice(F.split(text, WORD_END), 1, F.col("words").cast("int")), "")
    cut_text = F.when(F.col("words") < F.col("size"), first_words).otherwise(text)
    copies = mix.where("taken > 0").withColumn("words", F.explode(F.concat(whole, last)))
    return copies.select(
        *(cut_text.alias(c) if c == text_column else F.col("document").getField(c).alias(c) for c in names)
    )
