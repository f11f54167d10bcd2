"""Quality rules for documents, with verdicts on whole hosts.

Each document is measured with array functions inside the JVM. Documents that break a base rule are counted
by host; the failure rate of each host is shrunk towards the corpus rate by a beta prior fitted to all hosts,
so a host with few documents is judged mildly. Documents of hosts above the rate limit go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.frames import WORD, attach, bound, checkpointed

#: Fewest words a document may have.
MIN_WORDS = 10
#: Largest percentage of words inside repeated windows.
MAX_REPEATED_PERCENT = 20
#: Words in a window that counts as repeated when it is found again in the same text.
WINDOW = 5
#: Hosts whose shrunk failure rate is above this lose all their documents.
MAX_HOST_RATE = 0.5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"


def repeated_words(hashes: Column) -> Column:
    """Words inside windows of five words that the text holds twice or more, from the words' hashes.

    Windows are sorted by hash, so equal ones are neighbours; the starts of repeated windows are then sorted
    by position and their cover is added up. Values used in a lambda are bound by an outer one, so they are
    computed once for each text.
    """
    def starts(w: Column) -> Column:
        hashed = F.transform(
            F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)),
            lambda i: F.struct(F.xxhash64(*(F.get(w, i + (k - 1)) for k in range(WINDOW))).alias("h"), i.alias("i")),
        )
        return F.sort_array(hashed)

    def again(s: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(s, i).getField("h") == x.getField("h"), F.lit(False))

        marked = F.transform(s, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x.getField("i")))
        return F.sort_array(F.array_compact(marked))

    def cover(p: Column) -> Column:
        reach = F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

    counted = bound(bound(bound(hashes, starts), again), cover)
    return F.when(F.size(hashes) >= WINDOW, counted).otherwise(0).cast("long")


def document_measures(text: Column) -> dict[str, Column]:
    """Counts that the base rules read, by name; all 0 for a NULL or empty text."""
    text = F.coalesce(text, F.lit(""))
    kept = F.translate(text, SYMBOLS, "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(kept)).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.transform(words, lambda x: F.xxhash64(x))),
    }


def host_rates(measured: DataFrame) -> DataFrame:
    """Shrunk failure rate of each host, from rows with `host` and `base_failed`.

    Hosts' true rates are taken to follow a beta distribution. Its mean is the corpus rate; its strength comes
    from how much more the hosts' own rates vary than chance explains (method of moments), between 1 and
    a million pseudo-documents. The rate returned is the posterior mean (fails + a) / (documents + a + b).
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("base_failed").alias("fails")
    )
    total = hosts.agg(
        F.sum("n").alias("docs"), F.sum("fails").alias("failed"), F.count("*").alias("hosts"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("fails") * F.col("fails") / F.col("n")).alias("own"),
    )
    mean = F.col("failed") / F.col("docs")
    chance = mean * (1 - mean)
    # Weighted variance between hosts beyond the binomial one; NULL for a single host, which has none to show.
    between = F.try_divide(
        F.col("own") - F.col("docs") * mean * mean - (F.col("hosts") - 1) * chance,
        F.col("docs") - F.col("squares") / F.col("docs"),
    )
    strength = F.when(F.try_divide(chance, between) > 0, F.try_divide(chance, between) - 1).otherwise(1e6)
    prior = total.select(mean.alias("mean"), F.least(F.lit(1e6), F.greatest(F.lit(1.0), strength)).alias("strength"))
    rate = (F.col("fails") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return hosts.join(F.broadcast(prior)).select("host", rate.alias("host_rate"))


def judge_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """Measures and verdict of every row of `docs`: the id, `host`, the measures, `base_failed`, `host_rate`, `kept`.

    A document fails the base rules with fewer than 10 words, or with over 20 % of its words in five-word
    windows that it repeats. It is kept unless it fails or its host's shrunk failure rate is above the limit.
    NULL texts have no words and fail; rows with a NULL host are judged as one host. Repeated rows count
    and return as often as they come. The text is read once; only the measures are kept for the second pass.
    """
    measures = document_measures(F.col(text_column))
    measured = docs.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), *(c.alias(n) for n, c in measures.items())
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    measured = checkpointed(measured.withColumn("base_failed", failed))
    rates = checkpointed(host_rates(measured)).withColumnRenamed("host", "rated")
    judged = attach(measured, rates, F.col("host").eqNullSafe(F.col("rated"))).drop("rated")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))
