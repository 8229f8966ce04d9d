"""Exactly-once loading of new log files into a transactions table.

Layout below the table folder::

    data/load=<n>/outcome=valid/     typed rows of the files loaded by load n
    data/load=<n>/outcome=rejected/  their quarantined lines
    data/load=<n>/outcome=blank/     a row without text per blank line
    manifest/load=<n>/               one small file: file_name, lines, valid rows

A load is committed when its manifest entry exists. The manifest is written
last, as a single file that appears in one rename, so a file's rows are
visible either whole or not at all. Readers only read loads listed in the
manifest; a load interrupted before its manifest entry is invisible, and the
next run loads the same files again under a fresh folder (overwriting the
leftovers). Reruns skip every recorded file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.ingest import TYPED_COLUMNS, write_outcomes
from spendcast.session import path_exists
from spendcast.sources.logtext import classify_lines


def _manifest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = f"{table_dir}/manifest"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The manifest: one row per loaded file with its load number and counts."""
    m = _manifest(spark, table_dir)
    if m is None:
        return spark.createDataFrame([], "file_name string, lines long, valid long, load int")
    return m


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed transactions: rows of every load in the manifest."""
    m = _manifest(spark, table_dir)
    if m is None:
        return spark.createDataFrame(
            [], "line_id long, customer_id long, purchase_date date, trans_number int, trans_amount decimal(18,2)"
        )
    return _rows(spark, table_dir, m, "valid").select(*TYPED_COLUMNS)


def read_rejected(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantined lines of every load in the manifest, with the reason."""
    m = _manifest(spark, table_dir)
    if m is None:
        return spark.createDataFrame([], "line_id long, file_name string, reason string, line string")
    return _rows(spark, table_dir, m, "rejected").select("line_id", "file_name", "reason", "line")


def _rows(spark: SparkSession, table_dir: str, manifest: DataFrame, outcome: str) -> DataFrame:
    loads = [r[0] for r in manifest.select("load").distinct().collect()]
    return spark.read.parquet(f"{table_dir}/data").where(F.col("load").isin(loads) & (F.col("outcome") == outcome))


def append_new_files(lines: DataFrame, table_dir: str) -> int:
    """Loads the files of ``lines`` not yet in the manifest; returns files loaded.

    The number of loads (runs that found new files) is small, so the list of
    committed load numbers is the only thing read on the driver.
    """
    spark = lines.sparkSession
    m = _manifest(spark, table_dir)
    new_lines = lines if m is None else lines.join(m.select("file_name"), "file_name", "left_anti")
    if new_lines.limit(1).count() == 0:
        return 0
    last = None if m is None else m.agg(F.max("load")).first()[0]
    load = 0 if last is None else int(last) + 1

    written = f"{table_dir}/data/load={load}"
    write_outcomes(classify_lines(new_lines), written)
    classified = spark.read.parquet(written)
    entry = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("valid")
    )
    entry.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/manifest/load={load}")
    return spark.read.parquet(f"{table_dir}/manifest/load={load}").count()
