"""Ingestion of raw purchase-log lines into typed transactions.

Valid lines become ``(line_id, customer_id, purchase_date, trans_number,
trans_amount)`` rows; every other non-blank line goes to a quarantine with
the first reason that applies (see :mod:`spendcast.sources.logtext`).
Everything is a narrow projection of the lines except the small aggregates
of the profile and the per-file summary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spendcast.functions.dates import parse_yyyymmdd
from spendcast.sources.logtext import classify_lines, with_fields

TYPED_COLUMNS = ("line_id", "customer_id", "purchase_date", "trans_number", "trans_amount")
PROFILED = ("customer_id", "purchase_date", "trans_number", "trans_amount")


class InvalidDateError(ValueError):
    """Raised in strict mode for a log line whose date is not a real day."""


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Field count and first four fields of every line with at least one field."""
    return (
        with_fields(lines)
        .where(F.col("field_count") >= 1)
        .select("line_id", "field_count", "f1", "f2", "f3", "f4")
    )


def _raise_first(bad: DataFrame, what: str) -> None:
    first = bad.orderBy("line_id").select("line_id", "line").limit(1).collect()
    if first:
        raise InvalidDateError(f"{what} on log line {first[0]['line_id']}: {first[0]['line']!r}")


def parse_purchase_dates(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Date field of every line with at least two fields, parsed and flagged.

    In strict mode the first line (by line_id) with an impossible date raises
    :class:`InvalidDateError` instead.
    """
    f = with_fields(lines).where(F.col("field_count") >= 2)
    parsed = f.select(
        "line_id",
        "line",
        F.col("f2").alias("date_text"),
        parse_yyyymmdd(F.col("f2")).alias("purchase_date"),
    ).withColumn("is_valid", F.col("purchase_date").isNotNull())
    if strict:
        _raise_first(parsed.where(~F.col("is_valid")), "invalid date")
    return parsed.select("line_id", "date_text", "purchase_date", "is_valid")


def valid_transactions(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid lines."""
    return classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Non-blank lines that cannot become transactions, with the reason."""
    return classified.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")).select(
        "line_id", "file_name", "reason", "line"
    )


def by_outcome(classified: DataFrame) -> DataFrame:
    """Classified lines as they are stored: ``outcome`` is valid, rejected or blank, and only rejected lines keep their text."""
    reason = F.col("reason")
    outcome = F.when(reason.isNull(), "valid").when(reason == "blank", "blank").otherwise("rejected")
    text = F.when(outcome == "rejected", F.col("line"))
    return classified.select(*TYPED_COLUMNS, "file_name", "reason", text.alias("line"), outcome.alias("outcome"))


def write_outcomes(classified: DataFrame, path: str) -> None:
    """Writes every line once, in one pass over the text, partitioned by outcome."""
    by_outcome(classified).write.mode("overwrite").partitionBy("outcome").parquet(path)


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, blank, valid and rejected counts, first and last line_id."""
    r = F.col("reason")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(r == "blank").alias("blank"),
        F.count_if(r.isNull()).alias("valid"),
        F.count_if(r.isNotNull() & (r != "blank")).alias("rejected"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def profile_counts(nonblank: Column, valid: Column) -> list[Column]:
    """Aggregates behind the ingest profile (see :func:`profile_rows`)."""
    aggs = [F.count_if(nonblank).alias("parsed_rows"), F.count_if(valid).alias("clean_rows")]
    for c in PROFILED:
        aggs.append(F.count_if(nonblank & F.col(c).isNotNull()).alias(f"parsed_{c}"))
        aggs.append(F.count_if(valid & F.col(c).isNotNull()).alias(f"clean_{c}"))
    return aggs


def profile_rows(counts: dict) -> list[tuple[str, str, int, int]]:
    """``stage, column_name, rows, non_null`` rows from the profile counts."""
    return [
        (stage, c, int(counts[f"{stage}_rows"]), int(counts[f"{stage}_{c}"]))
        for stage in ("parsed", "clean")
        for c in PROFILED
    ]


def ingest_profile(classified: DataFrame) -> DataFrame:
    """Row and non-null counts per typed column, before and after cleaning.

    'parsed' counts every non-blank line with its typed values (null where a
    field is missing or malformed); 'clean' counts the valid rows.
    """
    nonblank = F.col("reason").isNull() | (F.col("reason") != "blank")
    totals = classified.agg(*profile_counts(nonblank, F.col("reason").isNull()))
    entries = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(c).alias("column_name"),
            F.col(f"{stage}_rows").cast("long").alias("rows"),
            F.col(f"{stage}_{c}").cast("long").alias("non_null"),
        )
        for stage in ("parsed", "clean")
        for c in PROFILED
    ]
    return totals.select(F.inline(F.array(*entries)))


@dataclass
class IngestResult:
    transactions: DataFrame
    rejected: DataFrame
    profile: DataFrame


def ingest(lines: DataFrame, out_dir: str, strict: bool = False) -> IngestResult:
    """Parses log lines and writes transactions, quarantine and profile.

    Lenient mode quarantines lines with impossible dates; strict mode stops
    with :class:`InvalidDateError` naming the first such line before writing
    anything. The text is classified in a single pass that writes every
    non-blank line once, partitioned by outcome: ``parsed/outcome=valid`` is
    the transactions table and ``parsed/outcome=rejected`` the quarantine
    (the raw text is kept for rejected lines only). The profile counts are observed
    during that same write.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines)
    if strict:
        _raise_first(classified.where(F.col("reason") == "bad_date"), "invalid date")
    parsed = by_outcome(classified).where(F.col("outcome") != "blank")
    table = f"{out_dir}/parsed"
    observed = Observation("ingest_profile")
    nonblank_rows = parsed.observe(observed, *profile_counts(F.lit(True), F.col("reason").isNull()))
    nonblank_rows.write.mode("overwrite").partitionBy("outcome").parquet(table)
    profile = spark.createDataFrame(
        profile_rows(observed.get), "stage string, column_name string, rows long, non_null long"
    )
    profile.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/profile")
    written = spark.read.parquet(table)
    return IngestResult(
        written.where(F.col("outcome") == "valid").select(*TYPED_COLUMNS),
        written.where(F.col("outcome") == "rejected").select("line_id", "file_name", "reason", "line"),
        spark.read.parquet(f"{out_dir}/profile"),
    )
