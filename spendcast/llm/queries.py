"""Corpus preparation over the tables of a data folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.calibration import labelled_sample
from spendcast.llm.decontamination import find_leaks
from spendcast.llm.divergence import source_divergence
from spendcast.llm.htmltext import extract_text
from spendcast.llm.lexical import rank_documents
from spendcast.llm.minhash import similar_groups
from spendcast.llm.mixing import mix_sources
from spendcast.llm.ngramtrie import score_texts
from spendcast.llm.quality import score_quality
from spendcast.llm.simhash import near_duplicate_groups
from spendcast.llm.substrings import remove_repeats
from spendcast.llm.tokencount import count_tokens
from spendcast.llm.toxicity import score_toxicity
from spendcast.llm.vptree import nearest_vectors

#: Labelled documents that the classifiers learn from at most.
TOXIC_EXAMPLES = 10_000
QUALITY_EXAMPLES = 4_000


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine over all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 512 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def _outside(remainder: int, of: int) -> Column:
    """Documents to learn from: those whose checksum leaves another remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of != remainder


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    examples = labelled_sample(docs, labels.where(_outside(2, of=4)), "toxic", TOXIC_EXAMPLES)
    scored = score_toxicity(docs, examples)
    return scored.select("doc_id", (~_outside(2, of=4)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a trigram model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_texts(docs, docs.where(_outside(2, of=7)))
    return scored.select("doc_id", (~_outside(2, of=7)).alias("held_out"), *scored.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, with the item and the place of the copy."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    examples = labelled_sample(docs, labels.where(_outside(0, of=5)), "quality", QUALITY_EXAMPLES)
    scored = score_quality(docs, examples)
    return scored.select("doc_id", (~_outside(0, of=5)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "bad_lines", "n_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to earlier ones, and a digest of the words it keeps."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one to keep of each."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=2)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by their words."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
