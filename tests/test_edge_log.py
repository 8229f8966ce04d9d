"""Small hand-made purchase logs with every awkward case the jobs must handle.

All customers, dates and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendcast.operators import holdout, ingest, reports
from spendcast.sources.logtext import read_text_log

EDGE_LOG = [
    " 00003 19970115  2   30.00",
    " 00001 19970101  1   11.77",
    " 00002 19970112  1   12.00",
    " 00002 19970112  5   77.00",
    " 00003 19980330  1   15.00",
    " 00003 19980402  1   20.00",
    " 00003 19980630  3   40.50",
    " 00004 19980501  1    9.99",
    " 00005 19971230  1   25.00",
    " 00005 19980415  1    0.00",
    " 00006 19971231  2   50.00",
    " 00007 19970301  1",
]

EXPECTED_TRAINING = {
    1: (-453.0, 1, 11.77, 11.77, 0.0, 0),
    2: (-442.0, 2, 89.00, 44.50, 0.0, 0),
    3: (0.0, 2, 45.00, 22.50, 60.50, 1),
    5: (-90.0, 1, 25.00, 25.00, 0.0, 1),
    6: (-89.0, 1, 50.00, 50.00, 0.0, 0),
}


def load_log(spark, tmp_path, lines, name="log.txt"):
    path = tmp_path / name
    path.write_text("\n".join(lines) + "\n")
    raw = read_text_log(spark, str(path))
    classified = ingest.classify_lines(raw)
    tx = ingest.valid_transactions(classified).withColumnRenamed("line_id", "purchase_id")
    return raw, classified, tx


def training(tx):
    return {
        r["customer_id"]: (
            r["recency"],
            r["frequency"],
            r["transAmount_sum"],
            r["transAmount_mean"],
            r["trans_90_total"],
            r["trans_90_flag"],
        )
        for r in holdout.training_table(tx).collect()
    }


def test_text_log_reads_in_line_order(spark, tmp_path):
    raw, classified, tx = load_log(spark, tmp_path, EDGE_LOG)
    assert [r["line_id"] for r in raw.orderBy("line_id").collect()] == list(range(1, 13))
    assert raw.orderBy("line_id").first()["line"] == EDGE_LOG[0]
    rejected = ingest.rejected_lines(classified).collect()
    assert [(r["line_id"], r["reason"]) for r in rejected] == [(12, "few_fields")]
    assert tx.count() == 11


def test_training_table_on_edge_log(spark, tmp_path):
    _, _, tx = load_log(spark, tmp_path, EDGE_LOG)
    got = training(tx)
    assert got == EXPECTED_TRAINING
    assert 4 not in got  # only buys in the holdout


def test_purchase_on_the_cutoff_day_is_history(spark, tmp_path):
    _, _, tx = load_log(spark, tmp_path, EDGE_LOG + [" 00006 19980401 1 10.00"])
    got = training(tx)
    assert got[6] == (0.0, 2, 60.0, 30.0, 0.0, 0)
    for cid in (1, 2, 3, 5):
        assert got[cid][0] == EXPECTED_TRAINING[cid][0] - 2


def test_descriptive_reports_on_edge_log(spark, tmp_path):
    _, _, tx = load_log(spark, tmp_path, EDGE_LOG)
    first = {r["customer_id"]: r for r in reports.first_purchases(tx).collect()}
    assert (first[2]["purchase_date"], first[2]["trans_number"], float(first[2]["trans_amount"])) == (
        dt.date(1997, 1, 12),
        1,
        12.0,
    )
    cr = reports.cohort_range(tx).first()
    assert (cr["first_cohort_date"], cr["last_cohort_date"]) == (dt.date(1997, 1, 1), dt.date(1998, 5, 1))
    monthly = {r["month"]: r["revenue"] for r in reports.monthly_revenue(tx).collect()}
    assert len(monthly) == 18
    assert sum(1 for v in monthly.values() if v == 0) == 12
    assert monthly[dt.date(1997, 1, 1)] == pytest.approx(130.77)
    assert monthly[dt.date(1997, 12, 1)] == pytest.approx(75.0)
    assert monthly[dt.date(1998, 6, 1)] == pytest.approx(40.5)
    firsts = [r["customer_id"] for r in reports.first_customers(tx, 2).orderBy("position").collect()]
    assert firsts == [3, 1]
    hist = reports.daily_history(tx).where(F.col("customer_id") == 2).collect()
    assert [(r["purchase_date"], r["trans_number"], r["trans_amount"]) for r in hist] == [
        (dt.date(1997, 1, 12), 6, 89.0)
    ]


AWKWARD = [
    "\t00011\t19970105\t1\t10.00\r",
    "",
    "   ",
    "00012 19970230 1 5.00",
    "00013 19970301 1 5.00",
    "00013 19970301 1 5.00",
    "00014 19970302 1 -4.50",
    "00015 19970303 2",
]


def test_awkward_lines(spark, tmp_path):
    raw, classified, tx = load_log(spark, tmp_path, AWKWARD)
    reasons = {r["line_id"]: r["reason"] for r in classified.collect()}
    assert reasons == {1: None, 2: "blank", 3: "blank", 4: "bad_date", 5: None, 6: None, 7: None, 8: "few_fields"}
    rows = {(r["customer_id"], float(r["trans_amount"])) for r in tx.collect()}
    assert rows == {(11, 10.0), (13, 5.0), (14, -4.5)}
    assert tx.where("customer_id = 13").count() == 2
    with pytest.raises(ingest.InvalidDateError, match="line 4"):
        ingest.ingest(raw, str(tmp_path / "strict"), strict=True)
    result = ingest.ingest(raw, str(tmp_path / "lenient"))
    profile = {(r["stage"], r["column_name"]): (r["rows"], r["non_null"]) for r in result.profile.collect()}
    assert profile == {
        ("parsed", "customer_id"): (6, 6),
        ("parsed", "purchase_date"): (6, 5),
        ("parsed", "trans_number"): (6, 6),
        ("parsed", "trans_amount"): (6, 5),
        ("clean", "customer_id"): (4, 4),
        ("clean", "purchase_date"): (4, 4),
        ("clean", "trans_number"): (4, 4),
        ("clean", "trans_amount"): (4, 4),
    }
    assert {r["line_id"]: r["reason"] for r in result.rejected.collect()} == {4: "bad_date", 8: "few_fields"}
    assert result.transactions.count() == 4


def test_log_spanning_under_the_holdout_gives_empty_training(spark, tmp_path):
    _, _, tx = load_log(spark, tmp_path, ["1 20200101 1 1.00", "2 20200201 1 2.00"])
    assert holdout.training_table(tx).count() == 0
    _, _, empty = load_log(spark, tmp_path, [""], "empty.txt")
    assert holdout.training_table(empty).count() == 0


def test_text_files_ingest_job(spark, tmp_path):
    from spendcast.plans.ingest import ingest_text_files

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.txt").write_text("\n".join(EDGE_LOG[:6]) + "\n")
    (folder / "b.txt").write_text("\r\n".join(EDGE_LOG[6:]) + "\r\n")
    tx = ingest_text_files(spark, str(folder), str(tmp_path / "out"))
    assert tx.count() == 11
    assert training(tx.withColumnRenamed("line_id", "purchase_id")) == EXPECTED_TRAINING


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    # Made-up lines; the file is split into many byte ranges read by different tasks.
    lines = [f"{i % 97} 2020{1 + i % 12:02d}{1 + i % 28:02d} {1 + i % 5} {i % 1000}.{i % 100:02d}" for i in range(20000)]
    path = tmp_path / "big.txt"
    path.write_text("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(16 * 1024))
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 1
        raw = read_text_log(spark, str(path))
        got = [r["line"] for r in raw.orderBy("line_id").collect()]
        ids = [r["line_id"] for r in raw.orderBy("line_id").collect()]
    finally:
        spark.conf.set(key, before)
    assert got == lines
    assert ids == list(range(1, len(lines) + 1))
