"""Turn raw documents into a mixed, tokenised training corpus.

`STAGES` names the steps in order. Each takes the session, the documents that the step before kept, and the folder
with the other tables (`labels`, `benchmark`). `run` writes every step's result as Parquet and hands it to the next.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import decontamination, mixing, similarity, toxicity
from innsight.llm.frames import checkpoint_folder
from innsight.llm.queries import table, token_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a model trained on all labelled documents among them."""
    weights = toxicity.toxicity_model(docs, table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), weights)["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word runs, the one with the smallest id."""
    return similarity.one_of_each(docs, run=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_items(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; `n_chars` follows where the budget cuts a text."""
    mixed = mixing.mixed_rows(mixing.mix_sources(docs))
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, from the files written for them."""
    return token_table(spark, docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table of `tables_dir`; intermediate tables stay in the shared checkpoint folder."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
