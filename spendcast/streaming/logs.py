"""Streaming ingestion of raw log files into transactions and a quarantine.

Each micro-batch is classified once; its valid rows and its rejected lines
are written to ``transactions/batch=<id>`` and ``quarantine/batch=<id>``,
replacing those folders, so a batch replayed after a restart rewrites the
same output and no line is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.ingest import TYPED_COLUMNS, rejected_lines, valid_transactions
from spendcast.sources.logtext import classify_lines
from spendcast.streaming.common import run_until_caught_up


def ingest_batches(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        valid_transactions(classified).write.mode("overwrite").parquet(f"{out_dir}/transactions/batch={batch_id}")
        rejected_lines(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        classified.unpersist()

    return write


def run_log_ingest(lines: DataFrame, out_dir: str) -> None:
    """Ingests every available log line of the stream ``lines``."""
    query = (
        lines.writeStream.foreachBatch(ingest_batches(out_dir))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The transactions table written so far."""
    try:
        return spark.read.parquet(f"{out_dir}/transactions").select(*TYPED_COLUMNS)
    except Exception:
        return spark.createDataFrame(
            [], "line_id long, customer_id long, purchase_date date, trans_number int, trans_amount decimal(18,2)"
        )


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines written so far, with their reason."""
    return spark.read.parquet(f"{out_dir}/quarantine").select("line_id", "file_name", "reason", "line")
