"""Prepare a document corpus for training, one written stage after the other.

Toxic documents go, one document of each group of near copies stays, passages
that earlier documents have are cut out, documents that hold benchmark items
go, and the rest is mixed by source.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.calibration import labelled_sample
from spendcast.llm.decontamination import find_leaks
from spendcast.llm.mixing import mix_sources
from spendcast.llm.queries import TOXIC_EXAMPLES
from spendcast.llm.simhash import near_duplicate_groups
from spendcast.llm.substrings import remove_repeats
from spendcast.llm.toxicity import score_toxicity
from spendcast.session import shared_dir

#: Documents at least this likely to be toxic are rejected.
TOXIC = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose score reaches ``TOXIC``, learnt from all labelled documents given."""
    examples = labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic", TOXIC_EXAMPLES)
    rejected = score_toxicity(docs, examples).where(F.col("score") >= TOXIC)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has out of the texts; every document keeps its row."""
    cut = remove_repeats(docs).where("n_removed > 0").select("doc_id", F.col("text").alias("_cut")).dropDuplicates(["doc_id"])
    text = F.coalesce("_cut", "text")
    changed = {"text": text, "n_chars": F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.length(text))}
    return docs.join(cut, "doc_id", "left").select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, each with ``taken``: how many of its words, repeats counted.

    The columns that the mix adds replace those of the same name.
    """
    added = ("size", "source_size", "target", "taken")
    taken = mix_sources(docs).where("taken > 0").select("doc_id", *added).dropDuplicates(["doc_id"])
    return docs.drop(*added).join(taken, "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeats),
    ("benchmark_leaks", without_benchmark),
    ("source_mix", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written in the shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
