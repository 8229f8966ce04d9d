"""Jobs: parsing and loading the raw purchase-log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.modeling.boosted import EmptyTrainingTable
from spendcast.operators import holdout, incremental, ingest
from spendcast.plans.common import memory_dir, output_dir
from spendcast.plans.features import HOLDOUT_CTES, TRAINING_ROWS, TRAINING_TABLE_SQL, build_training_table
from spendcast.sources import tables
from spendcast.sources.logtext import classify_lines, read_text_log


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field count and first four fields of every non-blank log line."""
    return ingest.parse_log_lines(tables.log_lines(spark, data_dir))


def parse_purchase_dates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Date field of each log line parsed, with impossible dates flagged."""
    return ingest.parse_purchase_dates(tables.log_lines(spark, data_dir), strict)


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank log line that cannot become a transaction, with the reason."""
    return ingest.rejected_lines(classify_lines(tables.log_lines(spark, data_dir)))


def log_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, valid and rejected line counts per log file."""
    return ingest.file_summary(classify_lines(tables.log_lines(spark, data_dir)))


def ingest_purchase_log(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parses the log into a written transactions table, quarantine and profile."""
    out = f"{output_dir(spark, data_dir, tables.LOG_LINES)}/ingest"
    return ingest.ingest(tables.log_lines(spark, data_dir), out, strict).transactions


def ingest_text_files(spark: SparkSession, path: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Parses raw log text files (a file, folder or glob) like :func:`ingest_purchase_log`.

    Lines are numbered in file order (see
    :func:`spendcast.sources.logtext.read_text_log`); outputs go to ``out_dir``.
    """
    return ingest.ingest(read_text_log(spark, path), out_dir, strict).transactions


def append_new_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads log files not loaded before; returns the whole table afterwards."""
    table_dir = f"{memory_dir(spark, data_dir, tables.LOG_LINES)}/appended"
    incremental.append_new_files(tables.log_lines(spark, data_dir), table_dir)
    return incremental.read_loaded(spark, table_dir)


def ingest_then_train(spark: SparkSession, data_dir: str, n_days: int = 90) -> DataFrame:
    """The customer training table of the log as parsed, files that arrived since the last run included.

    Keeps the transactions and the rejected lines as :func:`append_new_log_files`
    does, and writes the training table, which must not be empty.
    """
    transactions = append_new_log_files(spark, data_dir).withColumn("trans_amount", F.col("trans_amount").cast("double"))
    path = f"{output_dir(spark, data_dir, tables.LOG_LINES)}/training_table_{n_days}d"
    holdout.training_table(transactions, n_days).write.mode("overwrite").parquet(path)
    training = spark.read.parquet(path)
    if training.isEmpty():
        raise EmptyTrainingTable("the ingested log gives no training rows")
    return training


def compare_landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value in which the training tables of the raw log and of the typed purchases differ."""
    from_log, from_purchases = ingest_then_train(spark, data_dir), build_training_table(spark, data_dir)
    return holdout.training_differences(from_log, from_purchases, ("from_log", "from_purchases"))


_FIELDS = r"""
f AS (
  SELECT line_id, file_name, line, regexp_extract_all(line, '[^ \t\n\r\f\x0B]+') AS fs
  FROM log_lines),
p AS (
  SELECT *, len(fs) AS n, fs[1] AS f1, fs[2] AS f2, fs[3] AS f3, fs[4] AS f4,
         CASE WHEN regexp_full_match(fs[2], '[0-9]{8}') AND substr(fs[2], 1, 4) <> '0000'
                   AND strftime(try_strptime(fs[2], '%Y%m%d'), '%Y%m%d') = fs[2]
              THEN CAST(try_strptime(fs[2], '%Y%m%d') AS DATE) END AS d,
         CASE WHEN regexp_full_match(fs[1], '[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS cid,
         CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS qty,
         CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+([.][0-9]+)?')
              THEN TRY_CAST(fs[4] AS DECIMAL(18,2)) END AS amt
  FROM f),
c AS (
  SELECT *, CASE WHEN n = 0 THEN 'blank' WHEN n < 4 THEN 'few_fields' WHEN n > 4 THEN 'extra_fields'
                 WHEN cid IS NULL THEN 'bad_id' WHEN d IS NULL THEN 'bad_date'
                 WHEN qty IS NULL THEN 'bad_quantity' WHEN amt IS NULL THEN 'bad_amount' END AS reason
  FROM p)"""

PARSE_LOG_LINES_SQL = f"""
WITH {_FIELDS}
SELECT line_id, CAST(n AS INTEGER) AS field_count, f1, f2, f3, f4 FROM p WHERE n >= 1"""

PARSE_PURCHASE_DATES_SQL = f"""
WITH {_FIELDS}
SELECT line_id, f2 AS date_text, d AS purchase_date, d IS NOT NULL AS is_valid FROM p WHERE n >= 2"""

REJECTED_LOG_LINES_SQL = f"""
WITH {_FIELDS}
SELECT line_id, file_name, reason, line FROM c WHERE reason IS NOT NULL AND reason <> 'blank'"""

LOG_FILE_SUMMARY_SQL = f"""
WITH {_FIELDS}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'blank') AS rejected,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM c GROUP BY file_name"""

INGEST_PURCHASE_LOG_SQL = f"""
WITH {_FIELDS}
SELECT line_id, cid AS customer_id, d AS purchase_date, qty AS trans_number, amt AS trans_amount
FROM c WHERE reason IS NULL"""

INGEST_THEN_TRAIN_SQL = f"""
WITH {_FIELDS},
tx AS (SELECT cid AS customer_id, d AS purchase_date, amt FROM c WHERE reason IS NULL),{HOLDOUT_CTES}{TRAINING_ROWS}"""

COMPARE_LANDING_PATHS_SQL = f"""
WITH one AS (SELECT * FROM ({INGEST_THEN_TRAIN_SQL})), other AS (SELECT * FROM ({TRAINING_TABLE_SQL})),
names AS (SELECT unnest(['recency', 'frequency', 'transAmount_sum', 'transAmount_mean',
                         'trans_90_total', 'trans_90_flag']) AS column_name),
both_sides AS (
  SELECT customer_id, column_name,
         CAST(CASE column_name WHEN 'recency' THEN one.recency WHEN 'frequency' THEN one.frequency
              WHEN 'transAmount_sum' THEN one.transAmount_sum WHEN 'transAmount_mean' THEN one.transAmount_mean
              WHEN 'trans_90_total' THEN one.trans_90_total ELSE one.trans_90_flag END AS DOUBLE) AS from_log,
         CAST(CASE column_name WHEN 'recency' THEN other.recency WHEN 'frequency' THEN other.frequency
              WHEN 'transAmount_sum' THEN other.transAmount_sum WHEN 'transAmount_mean' THEN other.transAmount_mean
              WHEN 'trans_90_total' THEN other.trans_90_total ELSE other.trans_90_flag END AS DOUBLE) AS from_purchases
  FROM one FULL JOIN other USING (customer_id), names)
SELECT * FROM both_sides WHERE from_log IS DISTINCT FROM from_purchases"""
