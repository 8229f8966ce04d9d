"""Jobs over tables that change between runs."""

from __future__ import annotations

import datetime as dt

from spendcast.plans import features, ingest, streams

PURCHASE = "purchase_id long, customer_id long, purchase_date date, trans_number int, trans_amount double, source_file string, ingested_at timestamp"


def _purchases(customers: int) -> list[tuple]:
    days = (dt.date(2023, 1, 5), dt.date(2023, 6, 30))
    return [(2 * c + i, c, d, 1, 10.0, "f", dt.datetime(2023, 7, 1)) for c in range(customers) for i, d in enumerate(days)]


def test_a_table_rewritten_in_place_gives_new_results(spark, tmp_path):
    for customers in (3, 5):
        spark.createDataFrame(_purchases(customers), PURCHASE).write.mode("overwrite").parquet(f"{tmp_path}/purchases.parquet")
        assert features.build_training_table(spark, str(tmp_path)).count() == customers


def test_a_second_log_file_is_loaded_alone(spark, tmp_path):
    line = "line_id long, file_name string, line string"
    for day in (1, 2):
        rows = [(10 * day, f"day{day}.txt", f"7 2023010{day} 1 2.50"), (10 * day + 1, f"day{day}.txt", "no purchase")]
        spark.createDataFrame(rows, line).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log_lines.parquet")
        expected = [10 * d for d in range(1, day + 1)]
        assert sorted(r.line_id for r in ingest.append_new_log_files(spark, str(tmp_path)).collect()) == expected
        assert sorted(r.line_id for r in streams.log_ingest_stream(spark, str(tmp_path)).collect()) == expected


def test_training_on_the_ingested_log(spark, tmp_path):
    # Made-up log lines: customer 1 buys again within the last 90 days, customer 2 does not, customer 3 only then.
    lines = ["1 20230101 1 5.00", "1 20230101 1 5.00", "1 20230601 2 7.25", "2 20230110 1 -1.00", "3 20230601 1 9.00", "2 20230230 1 1.00"]
    spark.createDataFrame([(i, "a.txt", x) for i, x in enumerate(lines)], "line_id long, file_name string, line string").write.parquet(f"{tmp_path}/log_lines.parquet")
    rows = {tuple(r) for r in ingest.ingest_then_train(spark, str(tmp_path)).collect()}
    assert rows == {(1, -9.0, 2, 10.0, 5.0, 7.25, 1), (2, 0.0, 1, -1.0, -1.0, 0.0, 0)}
