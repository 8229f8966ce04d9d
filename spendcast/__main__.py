"""Command line: run (or resume) the whole customer-value pipeline.

    spark-submit --master ... -m spendcast /data/shop
    python -m spendcast /data/shop --stop-after training_table

Settings of the session (master, ``spark.checkpoint.dir``, memory) come from
``spark-submit`` or ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from spendcast.modeling.boosted import TreeSettings
from spendcast.plans.run import clv_run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendcast", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding purchases.parquet, log_lines.parquet, ...")
    parser.add_argument("--stop-after", help="last stage to run (ingest, training_table, tune_spend, ...)")
    parser.add_argument("--trees", type=int, default=TreeSettings.trees, help="trees per boosted model")
    parser.add_argument("--depth", type=int, default=TreeSettings.depth, help="maximum tree depth")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("spendcast").getOrCreate()
    settings = TreeSettings(trees=args.trees, depth=args.depth)
    clv_run(spark, args.data_dir, settings, args.stop_after).show(truncate=False)


if __name__ == "__main__":
    main()
