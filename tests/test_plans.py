"""Plan shape of the core jobs: pushed-down filters and no Python in the plan."""

from __future__ import annotations

from spendcast.operators import holdout, reports
from spendcast.plans.common import transactions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(transactions(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(purchase_date)" in text


def test_core_jobs_stay_in_the_jvm(spark, small_dir):
    tx = transactions(spark, small_dir)
    for df in (
        holdout.training_table(tx),
        reports.cohort_retention(tx),
        reports.first_purchases(tx),
        reports.monthly_revenue(tx),
    ):
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_training_table_reads_only_needed_columns(spark, small_dir):
    text = plan_text(holdout.training_table(transactions(spark, small_dir)))
    assert "source_file" not in text and "ingested_at" not in text


def test_full_lists_do_not_funnel_through_one_task(spark, small_dir):
    from pyspark.sql import functions as F

    from spendcast.operators import segments

    table = holdout.training_table(transactions(spark, small_dir))
    predictions = table.select(
        "customer_id", "recency", "trans_90_total", F.col("transAmount_sum").alias("pred_trans"),
        (F.col("frequency") / 100.0).alias("pred_prob"),
    )
    for df in (segments.top_spenders(predictions), holdout.training_table(transactions(spark, small_dir))):
        text = plan_text(df)
        assert "SinglePartition" not in text


def test_monthly_reports_scan_the_log_once(spark, small_dir):
    tx = transactions(spark, small_dir)
    for df in (reports.monthly_revenue(tx), reports.monthly_active_customers(tx), reports.new_customers_by_month(tx)):
        assert plan_text(df).count("Scan parquet") == 1


def test_folds_are_not_shuffled_by_label(spark, small_dir):
    from spendcast.modeling.folds import assign_folds

    text = plan_text(assign_folds(holdout.training_table(transactions(spark, small_dir))))
    assert "hashpartitioning(trans_90_flag" not in text


def test_reading_a_text_log_neither_sorts_nor_shuffles_its_text(spark, tmp_path):
    from spendcast.sources.logtext import read_text_log

    (tmp_path / "a.txt").write_text("1 20200101 1 1.00\n2 20200101 1 1.00\n")
    text = plan_text(read_text_log(spark, str(tmp_path)))
    lines = [x for x in text.splitlines() if "Exchange" in x and "line#" in x]
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text and not lines
