"""Find benchmark items inside documents.

Item and document are compared in windows as long as the item. Windows that share no run of five words with any
item cannot be similar to one, so windows are laid only where such a run lines a document up with an item. Each
window gets a SimHash fingerprint. Fingerprints are cut into one block more than the search radius has bits:
two of them within the radius agree in at least one block, so joining on blocks finds all of them. The
candidates' exact similarity over weighted runs of words decides. Everything runs on array functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.frames import attach, bound, checkpointed, row_key

#: Words in a run (shingle), and the least weighted similarity of a match.
RUN, SIMILARITY = 5, 0.8
#: Largest number of differing bits between fingerprints. At similarity 0.8 some 10 of 64 differ on average and
#: more than 19 in one case of 2000.
RADIUS = 19
#: A character of a script without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words(text: Column) -> Column:
    """Hashes of the words of a text, in order, without case and punctuation; empty for NULL.

    In scripts that put no spaces between words, each character is one.
    """
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $0 ")
    found = F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda x: x != "")
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda x: F.xxhash64(x))


def runs(hashed_words: Column) -> Column:
    """Hashes of the runs of five words, in order."""
    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - RUN)
        run = F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(RUN))))
        return F.when(F.size(w) >= RUN, run).otherwise(F.array().cast("array<bigint>"))

    return bound(hashed_words, hashed)


def short_runs(hashed_words: Column, lengths: list[int]) -> Column:
    """Distinct hashes of the runs of each of the `lengths`; each is the hash of the array of its words."""
    def hashed(w: Column) -> Column:
        return F.array_distinct(F.concat(*(F.transform(w, lambda _, i: F.xxhash64(F.slice(w, i + 1, n))) for n in lengths)))

    return bound(hashed_words, hashed)


def fingerprint(hashes: Column) -> Column:
    """SimHash: each of 64 bits is the one that most of the hashes have."""
    def majority(h: Column) -> Column:
        bits = F.transform(
            F.sequence(F.lit(0), F.lit(63)),
            lambda b: F.aggregate(h, F.lit(0), lambda a, x: a + F.getbit(x, b).cast("int")) * 2 > F.size(h),
        )
        powers = F.array(*(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)))
        set_bits = F.transform(bits, lambda on, b: F.when(on, F.get(powers, b)).otherwise(F.lit(0)))
        return F.aggregate(set_bits, F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))

    return bound(hashes, majority)


def blocks(print_column: str) -> Column:
    """The fingerprint's blocks as (number, bits): one more than RADIUS, as even as possible."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    cut = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned(print_column, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("bits"),
        )
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    return F.inline(F.array(*cut))


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Documents that hold an item: `key`, `doc_id`, `item_id`, `similarity`, one row per pair.

    `key` is `row_key(id, text)` of the document. Two windows are compared by their sets of five-word runs: the
    weight of the runs in both over the weight of all, where a run that n items share weighs 1 / n and
    one that only the document has weighs as much as the item's runs on average. Items of
    fewer than five words match where a text has exactly these words in a row, with similarity 1. Texts and items that
    are NULL or have no words match nothing. Repeated rows of a document give one row per
    item, as do repeated items with one id; items of equal text all match, also those with a NULL id.
    """
    # Items are told apart by their words, so that equal texts count once and an item needs no id.
    named = items.select(F.col(item_id_column).alias("item_id"), words(F.col(item_text_column)).alias("item_words"))
    named = named.where(F.size("item_words") > 0).withColumn("item_key", F.xxhash64("item_words"))
    named = checkpointed(named.dropDuplicates(["item_key", "item_id"]))
    prepared = named.where(F.size("item_words") >= RUN).dropDuplicates(["item_key"])
    prepared = prepared.select("item_key", runs(F.col("item_words")).alias("item_runs"))
    prepared = checkpointed(prepared.withColumn("item_print", fingerprint(F.col("item_runs"))))
    placed = prepared.select(
        F.size("item_runs").alias("length"), F.posexplode("item_runs").alias("offset", "item_run")
    ).distinct()

    keyed = docs.select(
        row_key(id_column, text_column).alias("key"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    read = keyed.select("key", F.posexplode(runs(words(F.col("text")))).alias("at", "run"))
    aligned = attach(read, placed, F.col("run") == F.col("item_run"), "inner")
    windows = aligned.groupBy("key").agg(
        F.collect_set(F.struct(F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length")).alias("windows")
    )
    windows = checkpointed(windows.withColumnRenamed("key", "window_key"))

    touched = attach(keyed, windows, F.col("key") == F.col("window_key"), "inner")
    cut = touched.select("key", "doc_id", runs(words(F.col("text"))).alias("all"), "windows").select(
        "key", "doc_id",
        F.explode(F.transform("windows", lambda w: F.struct(
            w["length"].alias("length"), F.slice("all", w["start"] + 1, w["length"]).alias("runs")))).alias("w"),
    )
    printed = cut.select("key", "doc_id", "w.length", "w.runs").distinct()
    printed = checkpointed(printed.withColumn("print", fingerprint(F.col("runs"))))

    item_blocks = prepared.select(F.size("item_runs").alias("item_length"), "item_print", blocks("item_print"))
    item_blocks = item_blocks.distinct().withColumnsRenamed({"block": "item_block", "bits": "item_bits"})
    near = attach(
        printed.select("length", "print").distinct().select("length", "print", blocks("print")),
        item_blocks,
        (F.col("length") == F.col("item_length")) & (F.col("block") == F.col("item_block"))
        & (F.col("bits") == F.col("item_bits"))
        & (F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS),
        "inner",
    )
    near = near.select(F.col("length").alias("near_length"), F.col("print").alias("near_print"), "item_print").distinct()

    shared = prepared.select("item_key", F.explode(F.array_distinct("item_runs")).alias("run"))
    weights = shared.groupBy("run").agg((1 / F.count("*")).alias("weight"))
    weighted = shared.join(weights, "run").groupBy("item_key").agg(
        F.map_from_entries(F.collect_set(F.struct("run", "weight"))).alias("weights")
    )
    known = prepared.join(weighted, "item_key").select(
        "item_key", "weights", F.col("item_print").alias("known_print"), F.size("item_runs").alias("known_length")
    )
    candidates = printed.join(near, (F.col("length") == F.col("near_length")) & (F.col("print") == F.col("near_print")))
    candidates = candidates.join(
        known, (F.col("item_print") == F.col("known_print")) & (F.col("length") == F.col("known_length"))
    )
    run_set = F.array_distinct("runs")
    both = F.aggregate(run_set, F.lit(0.0), lambda a, x: a + F.coalesce(F.element_at("weights", x), F.lit(0.0)))
    other = F.size(F.array_except(run_set, F.map_keys("weights")))
    total = F.aggregate(F.map_values("weights"), F.lit(0.0), lambda a, x: a + x)
    found = candidates.select("key", "doc_id", "item_key", (both / (total + other * total / F.size("weights"))).alias("similarity"))
    found = found.where(F.col("similarity") >= SIMILARITY).groupBy("key", "doc_id", "item_key").agg(
        F.max("similarity").alias("similarity")
    )
    short = named.where(F.size("item_words") < RUN).select("item_key", F.size("item_words").alias("n")).distinct()
    lengths = sorted(r.n for r in short.select("n").distinct().collect())
    if lengths:
        cut = keyed.select("key", "doc_id", F.explode(short_runs(words(F.col("text")), lengths)).alias("run"))
        copies = attach(cut, short, F.col("run") == F.col("item_key"), "inner")
        found = found.union(copies.select("key", "doc_id", "item_key", F.lit(1.0)))
    ids = named.select(F.col("item_key").alias("named_key"), "item_id")
    return attach(found, ids, F.col("item_key") == F.col("named_key"), "inner").groupBy("key", "doc_id", "item_id").agg(
        F.max("similarity").alias("similarity")
    )


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` (with `doc_id` and `text`) that hold no item of `items` (`item_id`, `text`)."""
    found = checkpointed(find_items(docs, items).select(F.col("key").alias("__found")).distinct())
    return attach(docs, found, row_key("doc_id", "text") == F.col("__found"), "left_anti")
