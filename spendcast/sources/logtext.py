"""Raw purchase-log text: splitting, validation and typing of lines.

A well-formed line has four whitespace-separated fields: customer id (ASCII
digits, leading zeros allowed), date as yyyyMMdd, quantity (signed integer)
and amount (signed decimal with digits on both sides of any point).
Whitespace is space, tab, CR, LF, FF and VT, which is exactly Java's ``\\s``;
fields are maximal runs of anything else, so accented letters or a
non-breaking space stay inside a field.

All checks are built-in expressions, so parsing runs inside whole-stage
code generation and scales with the number of input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.functions.dates import parse_yyyymmdd
from spendcast.functions.money import CENTS
from spendcast.session import ensure_checkpoint_dir

# Reasons a non-blank line is rejected, in the order they are tested.
REASONS = ("few_fields", "extra_fields", "bad_id", "bad_date", "bad_quantity", "bad_amount")

# File splits whose line counts are broadcast, about 100 bytes each; more are joined by a shuffle.
BROADCAST_SPLITS = 2_000_000

FIELD = r"\S+"
DIGITS = r"\A[0-9]+\z"
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
SIGNED_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Sign, integer digits and at most three decimals: enough to round half away
# from zero to cents without rounding twice.
DECIMAL_TO_MILLS = r"^([+-]?[0-9]+(\.[0-9]{1,3})?)"


def split_fields(line: str | Column) -> Column:
    """Array of the line's whitespace-separated fields."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(c, F.lit(FIELD), 0)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``field_count`` and ``f1``..``f4`` (null past the last field)."""
    fields = split_fields(line_col)
    out = lines.withColumn("_fields", fields)
    return out.select(
        *lines.columns,
        F.size("_fields").cast("int").alias("field_count"),
        *[F.get("_fields", i).alias(f"f{i + 1}") for i in range(4)],
    )


def customer_id_of(f: Column) -> Column:
    """ASCII digits as bigint (leading zeros ignored); null if not digits or too large."""
    return F.when(f.rlike(DIGITS), f.try_cast("bigint"))


def quantity_of(f: Column) -> Column:
    """Optionally signed integer within int range, else null."""
    return F.when(f.rlike(SIGNED_INTEGER), f.try_cast("int"))


def amount_of(f: Column) -> Column:
    """Optionally signed decimal rounded half away from zero to cents, else null.

    The text is cut after its third decimal before the cast: half-away
    rounding to cents depends on that digit only, and cutting avoids a
    second rounding. Values beyond ``decimal(18,2)`` give null.
    """
    mills = F.regexp_extract(f, DECIMAL_TO_MILLS, 1).try_cast("decimal(38,3)")
    return F.when(f.rlike(SIGNED_DECIMAL), F.round(mills, 2).try_cast(CENTS))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parses every line: fields, typed values and a rejection reason.

    Output columns: the input columns, ``field_count``, ``customer_id``,
    ``purchase_date``, ``trans_number``, ``trans_amount`` and ``reason``
    (null for a valid line, ``'blank'`` for a line without fields, else the
    first of :data:`REASONS` that applies).
    """
    f = with_fields(lines)
    cid = customer_id_of(F.col("f1"))
    day = parse_yyyymmdd(F.col("f2"))
    qty = quantity_of(F.col("f3"))
    amt = amount_of(F.col("f4"))
    n = F.col("field_count")
    reason = (
        F.when(n == 0, F.lit("blank"))
        .when(n < 4, F.lit("few_fields"))
        .when(n > 4, F.lit("extra_fields"))
        .when(cid.isNull(), F.lit("bad_id"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(qty.isNull(), F.lit("bad_quantity"))
        .when(amt.isNull(), F.lit("bad_amount"))
    )
    return f.select(
        *lines.columns,
        "field_count",
        "f2",
        cid.alias("customer_id"),
        day.alias("purchase_date"),
        qty.alias("trans_number"),
        amt.alias("trans_amount"),
        reason.alias("reason"),
    )


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Reads raw log text files into ``(line_id, file_name, line)`` rows.

    ``line_id`` numbers lines 1, 2, ... by file name, then by the byte offset
    of the file split, then by position inside the split, so it follows file
    order. The text is read once and kept in the checkpoint folder; lines are counted
    per file split, and the counts of the splits before it are added to each line's
    place in its split, so text is neither sorted nor shuffled. The text reader strips
    line endings; a leftover carriage return is whitespace to the parser anyway.
    """
    ensure_checkpoint_dir(spark)
    split = ["file_name", "_block"]
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    raw = raw.checkpoint()
    counts = raw.groupBy(*split).agg(F.count("*").alias("_lines"), F.min("_pos").alias("_first")).checkpoint()
    earlier = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")
    offsets = counts.select(*split, before.alias("_offset"))
    if counts.count() <= BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return raw.join(offsets, split).select((F.col("_pos") + F.col("_offset") + 1).alias("line_id"), "file_name", "line")
