"""Streaming jobs: multi-batch arrival, restarts, and equality with batch jobs.

The purchase rows are made up for the test; each arrival file is one batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendcast.operators import ingest, reports
from spendcast.operators.cleaning import complete_transactions
from spendcast.streaming import logs, purchases
from spendcast.streaming.common import parquet_stream, run_update_stream

SCHEMA = (
    "purchase_id long, customer_id long, purchase_date date, trans_number int, trans_amount double, "
    "source_file string, ingested_at timestamp"
)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


ROWS = [
    (1, 10, dt.date(2020, 1, 5), 1, 10.00, "a", ts("2020-01-06 01:00:00")),
    (2, 10, dt.date(2020, 1, 3), 2, 5.50, "a", ts("2020-01-06 02:00:00")),
    (3, 11, dt.date(2020, 1, 31), 1, 7.25, "b", ts("2020-02-08 00:00:00")),
    (4, 11, dt.date(2020, 1, 30), 1, 3.00, "c", ts("2020-02-08 00:00:01")),
    (2, 10, dt.date(2020, 1, 3), 2, 5.50, "a", ts("2020-03-01 00:00:00")),
    (5, 12, dt.date(2020, 2, 1), 1, None, "c", ts("2020-02-02 00:00:00")),
    (6, 10, dt.date(2020, 1, 3), 1, -1.25, "d", ts("2020-01-02 12:00:00")),
    (7, 12, dt.date(2020, 2, 2), 1, float("nan"), "d", ts("2020-02-03 00:00:00")),
    (8, 12, dt.date(2020, 2, 2), 3, 0.10, "d", ts("2020-02-03 00:00:00")),
]


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def stream_of(spark, folder):
    return parquet_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_streams_equal_batch_after_restart(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    by_arrival = sorted(ROWS, key=lambda r: r[6])
    land(spark, landing, by_arrival[:3], "part1")
    land(spark, landing, by_arrival[3:5], "part2")
    jobs = {
        "monthly": purchases.monthly_revenue_updates,
        "first": purchases.first_purchase_updates,
        "totals": purchases.customer_total_updates,
        "dedup": purchases.unique_purchase_updates,
    }
    for name, build in jobs.items():
        run_update_stream(build(stream_of(spark, landing)), f"{out}/{name}", f"{out}/{name}/checkpoint")
    land(spark, landing, by_arrival[5:], "part3")
    for name, build in jobs.items():
        run_update_stream(build(stream_of(spark, landing)), f"{out}/{name}", f"{out}/{name}/checkpoint")
        # a rerun with no new files changes nothing
        run_update_stream(build(stream_of(spark, landing)), f"{out}/{name}", f"{out}/{name}/checkpoint")

    tx = complete_transactions(spark.createDataFrame(ROWS, SCHEMA))
    assert as_set(purchases.first_purchases_result(spark, f"{out}/first")) == as_set(reports.first_purchases(tx))

    result = purchases.customer_totals_result(spark, f"{out}/totals")
    totals = {r["customer_id"]: tuple(r)[1:] for r in result.collect()}
    assert totals == {
        10: (4, 19.75, dt.date(2020, 1, 3), dt.date(2020, 1, 5)),
        11: (2, 10.25, dt.date(2020, 1, 30), dt.date(2020, 1, 31)),
        12: (1, 0.10, dt.date(2020, 2, 2), dt.date(2020, 2, 2)),
    }

    daily = {r["purchase_date"]: tuple(r)[1:] for r in purchases.daily_revenue_result(spark, f"{out}/dedup").collect()}
    assert daily[dt.date(2020, 1, 3)] == (2, 4.25, 1)
    assert daily[dt.date(2020, 2, 2)] == (1, 0.10, 0)

    monthly = {r["month"]: tuple(r)[1:] for r in purchases.monthly_revenue_result(spark, f"{out}/monthly").collect()}
    # Jan rows arriving after 2020-02-08 00:00 UTC are late: id 4 (one second after) and the
    # re-delivered copy of id 2 on 2020-03-01; id 3 arrives exactly at the boundary, on time.
    assert monthly[dt.date(2020, 1, 1)] == (10.00 + 5.50 + 7.25 - 1.25, 4, 3.00 + 5.50, 2)
    assert monthly[dt.date(2020, 2, 1)] == (0.10, 1, 0.0, 0)


def test_log_ingest_stream_equals_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    files = {
        "f1": ["1 20200101 1 1.00", "bad line here", "2 20200102 1 2.00"],
        "f2": ["", "3 20200230 1 1.00", "4 20200103 2 3.50"],
    }
    line_id = 0
    all_rows = []
    for name, lines in files.items():
        rows = []
        for line in lines:
            line_id += 1
            rows.append((line_id, name, line))
        all_rows += rows
        spark.createDataFrame(rows, "line_id long, file_name string, line string").coalesce(1).write.parquet(
            f"{landing}/{name}"
        )
        logs.run_log_ingest(parquet_stream(spark, f"{landing}/*", 1), out)
    batch = ingest.valid_transactions(
        ingest.classify_lines(spark.createDataFrame(all_rows, "line_id long, file_name string, line string"))
    )
    assert as_set(logs.ingested(spark, out)) == as_set(batch)
    reasons = {r["line_id"]: r["reason"] for r in logs.quarantined(spark, out).collect()}
    assert reasons == {2: "few_fields", 5: "bad_date"}
    assert logs.ingested(spark, out).where(F.col("line_id") == 6).first()["trans_number"] == 2


def test_compaction_keeps_the_state(spark, tmp_path):
    from spendcast.streaming.common import compact

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    by_arrival = sorted(ROWS, key=lambda r: r[6])
    for i, row in enumerate(by_arrival[:6]):
        land(spark, landing, [row], f"part{i}")
    run_update_stream(purchases.customer_total_updates(stream_of(spark, landing)), out, f"{out}/checkpoint")
    before = as_set(purchases.customer_totals_result(spark, out))
    assert compact(spark, out, *purchases.CUSTOMER_TOTALS_STATE, min_batches=2)
    assert as_set(purchases.customer_totals_result(spark, out)) == before
    for i, row in enumerate(by_arrival[6:]):
        land(spark, landing, [row], f"later{i}")
    run_update_stream(purchases.customer_total_updates(stream_of(spark, landing)), out, f"{out}/checkpoint")
    tx = complete_transactions(spark.createDataFrame(ROWS, SCHEMA))
    expected = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)), F.sum("trans_amount"), F.min("purchase_date"), F.max("purchase_date")
    )
    got = {r[0]: (r[1], round(r[2], 2), r[3], r[4]) for r in purchases.customer_totals_result(spark, out).collect()}
    want = {r[0]: (r[1], round(r[2], 2), r[3], r[4]) for r in expected.collect()}
    assert got == want
