"""Link documents whose sets of word runs (shingles) are similar, by a grouped prefix join.

Two sets with Jaccard similarity t or more share a shingle among the rarest few of each: the prefix, which is
short because t is high. Documents of equal size, prefix and sketch form a group, and groups are looked up by the
shingles of their prefixes. Pairs of groups that size, place in the prefix or sketches rule out are dropped; the
others are expanded to their documents and verified on whole sets. A sketch has the parity of the number of
shingles in each of 256 hash buckets: sketches that differ in n bits belong to sets that differ in n shingles or more.

Only components are wanted, so not every link has to be looked at. A first round compares the documents that
share a prefix shingle with one of them only, the hub, and what that leaves apart with other hubs. A last round
compares what is still apart: documents with a common prefix shingle that are not yet in one component. No link between components can be missed, and a
thousand near copies cost a thousand comparisons, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.components import connected_components
from innsight.llm.frames import attach, checkpointed, row_key
from innsight.llm.words import mixed, shingles

#: One in so many shingles is counted over the corpus and comes first in the order; the others follow by hash.
#: Any fixed order gives right results, and counted ones are enough to fill all but the shortest prefixes.
COUNTED = 3
#: Bits of a sketch.
SKETCH = 256


def possible(one: str, other: str, percent: int) -> Column:
    """Whether two groups can be similar that share the shingle at hand.

    The groups are given by the prefixes of their columns `size`, `place` and `sketch`.
    """
    size, other_size = F.col(f"{one}size"), F.col(f"{other}size")
    overlap = F.ceil((size + other_size) * percent / (100 + percent))
    differing = sum(
        (F.bit_count(F.get(f"{one}sketch", F.lit(i)).bitwiseXOR(F.get(f"{other}sketch", F.lit(i)))) for i in range(SKETCH // 64)),
        F.lit(0),
    )
    return (
        (F.col(f"{one}place") <= size - overlap)
        & (F.col(f"{other}place") <= other_size - overlap)
        & (differing <= size + other_size - 2 * overlap)
    )


def shingle_rows(docs: DataFrame, run: int, percent: int) -> DataFrame:
    """One row per document: `doc_id`, `key`, `size`, `content`, `sketch`, `counted`, `rest`.

    `content` is a hash of the whole set, `counted` the shingles to count over the corpus, and `rest` as many of
    the others as the prefix needs beyond them.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, sketches, counted, rest = [], [], [], [], []
            for text in batch.column(2):
                found = shingles(text.as_py(), run)
                first = found.view(np.uint64) % np.uint64(COUNTED) == 0
                prefix = len(found) - -(-percent * len(found) // 100) + 1
                whole = mixed(found.view(np.uint64) + np.uint64(len(found))).sum(dtype=np.uint64)
                sizes.append(len(found))
                contents.append(int(mixed(np.array([whole])).view(np.int64)[0]))
                parity = np.bincount(found.view(np.uint64) >> np.uint64(56), minlength=SKETCH) & 1
                sketches.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
                counted.append(found[first])
                rest.append(found[~first][: max(0, prefix - int(first.sum()))])
            lists = {"sketch": sketches, "counted": counted, "rest": rest}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "key": batch.column(1),
                "size": pa.array(sizes, pa.int64()), "content": pa.array(contents, pa.int64()),
                **{k: pa.array(v, pa.list_(pa.int64())) for k, v in lists.items()},
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key long, size long, content long, sketch array<long>, counted array<long>, rest array<long>"
    return docs.select("doc_id", "key", "text").mapInArrow(rows, schema)


def whole_sets(docs: DataFrame, wanted: DataFrame, run: int) -> DataFrame:
    """The sets of the documents whose `key` is in `wanted` (key, content): `content` and `shingles`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shingles(x.as_py(), run) for x in batch.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"content": batch.column(0), "shingles": found})

    wanted = wanted.withColumnRenamed("key", "wanted_key")
    texts = attach(docs, wanted, F.col("key") == F.col("wanted_key"), "inner").select("content", "text")
    return texts.mapInArrow(rows, "content long, shingles array<long>")


def prefixes(documents: DataFrame, percent: int) -> DataFrame:
    """Prefix of each document that can have a partner: `content`, `size`, `sketch`, `prefix` (place, shingle).

    Shingles found once in the corpus are the rarest; they take up places but lead to no partner, so they are
    neither joined nor kept.
    """
    held = documents.select("content", F.explode("counted").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    shared = held.join(counts, "shingle").groupBy("content").agg(
        F.sort_array(F.collect_set(F.struct("times", "shingle"))).alias("shared")
    )
    sizes = documents.select("content", "size", "sketch", F.size("counted").alias("n_counted"), "rest").where("size > 0")
    length = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    single = F.col("n_counted") - F.size("shared")
    early = F.transform("shared", lambda x, i: F.struct((single + i).alias("place"), x["shingle"].alias("shingle")))
    late = F.transform("rest", lambda x, i: F.struct((F.col("n_counted") + i).alias("place"), x.alias("shingle")))
    both = sizes.join(shared, "content", "left").withColumn(
        "shared", F.coalesce("shared", F.array().cast("array<struct<times:bigint,shingle:bigint>>"))
    )
    prefix = F.filter(F.concat(early, late), lambda x: x["place"] < F.col("length"))
    found = both.withColumn("length", length).select("content", "size", "sketch", prefix.alias("prefix"))
    return found.where(F.size("prefix") > 0)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (a, b) of contents whose sets are similar enough."""
    one = sets.select(F.col("content").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("content").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    close = 100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(one, "a").join(two, "b").where(close).select("a", "b")


def similar_documents(
    docs: DataFrame, run: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Component of each document under links of similarity `percent` or more: one row per row of `docs`.

    Returns `doc_id`, `key` (`row_key` of id and text), `n_shingles`, `component_id` (the smallest id in the
    component) and `first_key` (the key of one row of the component that has this id). Shingles are runs of `run`
    words without regard to the case of A-Z; a text with fewer words is one shingle, and NULL texts and texts
    without words have none and stay alone. Rows with equal ids are documents of their own.
    """
    keyed = docs.select(
        F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text")
    )
    rows = checkpointed(shingle_rows(keyed, run, percent))
    # Documents with equal sets are one node of the graph; one of them stands for all.
    copies = rows.groupBy(F.col("content").alias("copied")).agg(F.min("key").alias("kept"), F.count("*").alias("n"))
    copies = checkpointed(copies.where("n > 1").drop("n"))
    nodes = attach(rows, copies, F.col("content") == F.col("copied")).where("copied IS NULL OR key = kept")

    grouped = prefixes(nodes, percent).groupBy("size", "prefix", "sketch").agg(
        F.min("content").alias("group"), F.collect_set("content").alias("members")
    )
    grouped = checkpointed(grouped)
    members = grouped.select("group", F.explode("members").alias("content"))
    index = grouped.select("group", "size", "sketch", F.explode("prefix").alias("p")).select("group", "size", "sketch", "p.*")
    partners = index.groupBy("shingle").agg(F.count("*").alias("groups"), F.min_by(
        F.struct(F.col("group").alias("hub"), F.col("size").alias("hub_size"), F.col("place").alias("hub_place"),
                 F.col("sketch").alias("hub_sketch")),
        F.struct("place", "group")).alias("h"))

    with_hubs = index.join(partners.where("groups > 1").select("shingle", "h.*"), "shingle")
    to_hub = with_hubs.where((F.col("group") != F.col("hub")) & possible("", "hub_", percent))
    stars = to_hub.select("group", "hub").distinct().union(grouped.select("group", F.col("group").alias("hub")))
    first = members.join(stars, "group").select(F.col("content").alias("a"), F.col("hub").alias("b")).where("a <> b")
    first = checkpointed(first.distinct())
    links = checkpointed(compared(first, keyed, nodes, run, percent))
    found = checkpointed(connected_components(links))

    # Near copies that are not similar to their first hub mostly are to another: each shingle offers one at random.
    placed, apart = still_apart(index, members, found)
    others = apart.where("component = main").groupBy("shingle").agg(F.min_by(
        F.struct(F.col("group").alias("hub"), F.col("size").alias("hub_size"), F.col("place").alias("hub_place"),
                 F.col("sketch").alias("hub_sketch")),
        F.xxhash64("group", "shingle")).alias("h"))
    tried = apart.where("component <> main").join(others.select("shingle", "h.*"), "shingle").where(possible("", "hub_", percent))
    tried = tried.select("group", "hub").distinct().join(members, "group").select(F.col("content").alias("a"), F.col("hub").alias("b"))
    tried = checkpointed(tried.join(first, ["a", "b"], "left_anti"))
    links = checkpointed(links.union(compared(tried, keyed, nodes, run, percent)))
    found = checkpointed(connected_components(links))
    first = first.union(tried)

    # A pair is looked at once: with the first shingle that its prefixes share.
    placed, apart = still_apart(index, members, found)
    before = Window.partitionBy("group", "component").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    apart = apart.withColumn("earlier", F.collect_list("shingle").over(before))
    outside = apart.where("component <> main").select(
        "shingle", *(F.col(c).alias(f"outer_{c}") for c in ("group", "component", "size", "place", "sketch", "earlier"))
    )
    one_way = (F.col("component") == F.col("main")) | (
        F.struct("group", "component") < F.struct(F.col("outer_group").alias("group"), F.col("outer_component").alias("component"))
    )
    near = apart.join(outside, "shingle").where(
        (F.col("component") != F.col("outer_component")) & one_way & possible("", "outer_", percent)
        & ~F.arrays_overlap("earlier", "outer_earlier")
    )
    near = near.select("group", "component", "outer_group", "outer_component")
    outer = placed.select(*(F.col(c).alias(f"outer_{c}") for c in placed.columns))
    second = near.join(placed, ["group", "component"]).join(outer, ["outer_group", "outer_component"]).select(
        F.least("content", "outer_content").alias("a"), F.greatest("content", "outer_content").alias("b")
    )
    second = checkpointed(second.distinct().join(first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    more = checkpointed(compared(second, keyed, nodes, run, percent))
    if not more.isEmpty():
        found = checkpointed(connected_components(links.union(more)))

    # Rows without a shingle stand alone.
    node = F.when(F.col("size") > 0, F.coalesce("component", "content"))
    linked = attach(rows.select("doc_id", "key", "size", "content"), found, F.col("content") == F.col("node"))
    linked = linked.select("doc_id", "key", "size", node.alias("component"))
    firsts = linked.where("component IS NOT NULL").groupBy(F.col("component").alias("of")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first"), F.count("*").alias("n")
    )
    firsts = checkpointed(firsts.where("n > 1").drop("n"))
    return attach(linked, firsts, F.col("component") == F.col("of")).select(
        "doc_id", "key", F.col("size").alias("n_shingles"),
        F.when(F.col("of").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce("first.key", "key").alias("first_key"),
    )


def still_apart(index: DataFrame, members: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The component of each content, and the rows of `index` whose shingle lies in several components.

    The latter name the `main` component of the shingle: that of the group with the shingle in the first place.
    """
    placed = members.join(found.withColumnRenamed("node", "content"), "content", "left").select(
        "group", "content", F.coalesce("component", "content").alias("component")
    )
    placed = checkpointed(placed)
    apart = index.join(placed.select("group", "component").distinct(), "group")
    hubs = apart.groupBy("shingle").agg(
        F.min_by("component", F.struct("place", "component")).alias("main"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low <> high").select("shingle", "main")
    return placed, checkpointed(apart.join(hubs, "shingle"))


def compared(pairs: DataFrame, keyed: DataFrame, nodes: DataFrame, run: int, percent: int) -> DataFrame:
    """The `pairs` of contents that are similar, from the texts of one document each."""
    wanted = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    texts = checkpointed(nodes.select("key", "content").join(wanted, "content", "left_semi").dropDuplicates(["content"]))
    sets = whole_sets(keyed, texts, run).dropDuplicates(["content"])
    return similar_pairs(pairs, sets, percent)


def one_of_each(docs: DataFrame, run: int = 5, percent: int = 80) -> DataFrame:
    """One row of `docs` (with `doc_id` and `text`) for each component, the one with the smallest id."""
    found = similar_documents(docs, run, percent)
    # Mostly far fewer rows go than stay, so the texts are filtered by those that go.
    others = found.groupBy(F.col("key").alias("__key"), (F.col("key") == F.col("first_key")).alias("__kept")).agg(F.count("*").alias("__rows"))
    others = checkpointed(others.where("NOT __kept OR __rows > 1"))
    key = row_key("doc_id", "text") == F.col("__key")
    once = attach(docs, others, key, "left_anti")
    # Rows that agree in id and text share a key; of these, one is taken.
    again = attach(docs, others.where("__kept"), key, "inner").dropDuplicates(["__key"]).select(*docs.columns)
    return once.union(again)
