"""The corpus operators applied to a folder of Parquet tables (documents, labels, pages, benchmark)."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import (
    alignment,
    decontamination,
    extraction,
    frames,
    language,
    mixing,
    negatives,
    passages,
    quality,
    sharding,
    similarity,
    tokencounts,
    tokens,
    toxicity,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key written as text; NULL for a NULL key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus, sources weighted 3, 1, 2 in turn, takes of each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "document.doc_id", "size", "source_size", "target", "taken", "document.source", "passes", "part"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of each document among eight, its place there, and its shard among nine."""
    placed = sharding.assign_shards(table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether its own rules and its host's failure rate keep it."""
    judged = quality.judge_documents(table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_rate",
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, from a model trained on the labelled documents outside fold 0 of 5."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.toxicity_model(docs, labels)).alias("found"))
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(True)).alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.offending",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by a network trained on the documents outside fold 2 of 4."""
    docs = table(spark, tables_dir, "documents")
    net = language.language_model(docs.where(fold("doc_id", 4) != 2))
    named = docs.select("doc_id", language.language(F.col("text"), net).alias("found"))
    return named.select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(True)).alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        "found.score",
    )


def token_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token ids of `docs`, each text ended by id 2, and describe each document as read back.

    The files stay in a new folder under the shared checkpoint folder.
    """
    folder = f"{frames.checkpoint_folder(spark)}/tokens-{uuid4().hex}"
    files = tokens.write_tokens(docs, folder, tokens.default_tokenizer(), end_id=2)
    return tokens.read_tokens(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read back from the files written for them."""
    return token_table(spark, table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page, without menus, adverts, notices and other parts around it."""
    pages = table(spark, tables_dir, "pages")
    text = pages.select("page_id", "url", extraction.extract_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how similar the passage is to it."""
    docs, items = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return decontamination.find_items(docs, items).select("doc_id", "item_id", "similarity")


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of each document under links of 85 % of four-word shingles or more."""
    found = similarity.similar_documents(table(spark, tables_dir, "documents"), run=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document inside passages of 50 bytes or more that earlier documents have, and what is left."""
    left = passages.remove_passages(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links between the tokens that a byte-level and a piece vocabulary give each document."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return alignment.align_documents(table(spark, tables_dir, "documents"), *vocabularies)


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector: other labels that score 50 to 95 % of a positive.

    A seventh of the labels is moved on by one first, so that near vectors with different labels exist.
    """
    rows = table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 1024 tokens."""
    docs = table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokencounts.token_count(F.col("text"), tokens.default_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
