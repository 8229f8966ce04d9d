"""Distributed row numbering in a global order.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into a
single task. Ranking a whole customer table instead goes through Spark's
range-partitioned sort: each sorted partition numbers its own rows
(``monotonically_increasing_id`` keeps the partition index in its upper
bits), the table is checkpointed to the shared checkpoint folder so the
numbering is fixed even if executors are lost, and a running count per
partition (one row per partition, a size bounded by the partition count,
not the data) is broadcast to turn local positions into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    group: str | None = None,
) -> DataFrame:
    """Adds ``rank_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so ranks are
    reproducible. With ``group``, ranks restart at 1 in every value of that
    low-cardinality column (for example a 0/1 label); rows are then ordered by
    ``group`` first.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = ([F.col(group)] if group else []) + list(order)
    numbered = df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)

    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = sorted(
        (r["_part"], r["_n"])
        for r in numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, total = [], 0
    for p, n in counts:
        offsets.append((int(p), total))
        total += int(n)
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    ranked = numbered.join(F.broadcast(offset_df), part == F.col("_part")).withColumn(
        rank_col, F.col("_offset") + local + F.lit(1)
    )
    if group:
        # A literal per group value: a join would shuffle all rows by these few values.
        before = None
        for value, first in ranked.groupBy(group).agg(F.min(rank_col)).collect():
            same = F.col(group).eqNullSafe(F.lit(value))
            before = F.when(same, first - 1) if before is None else before.when(same, first - 1)
        if before is not None:
            ranked = ranked.withColumn(rank_col, F.col(rank_col) - before)
    return ranked.select(*df.columns, F.col(rank_col).cast("long").alias(rank_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with ranks 1..k.

    Plans as ``TakeOrderedAndProject``: each partition keeps its own best
    ``k`` and only those reach the final step, so the cost does not grow with
    the table beyond one scan.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def running_totals(df: DataFrame, columns: Sequence[str], group: Sequence[str], order: str) -> DataFrame:
    """Adds ``<column>_upto``: the sum of each column over its group up to and including the row.

    ``order`` must not repeat within a group. The table is sorted over all
    partitions and checkpointed; each partition sums its own rows, and the totals
    of the partitions before it, a few rows per partition, are added.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = placed.groupBy("_part", *group).agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_part", *group, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy("_part", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    totals = [(F.sum(c).over(within) + F.col(f"_{c}")).alias(f"{c}_upto") for c in columns]
    return placed.join(F.broadcast(before), ["_part", *group]).select(*df.columns, *totals)


def values_at(df: DataFrame, column: str, key: str, positions: Sequence[int]) -> list:
    """The values of ``column`` at the given 1-based positions of its ascending order.

    ``key`` is unique, which lets the sort spread rows of equal value.
    """
    ranked = global_rank(df.select(column, key), [F.col(column), F.col(key)], "_position")
    found = {r["_position"]: r[column] for r in ranked.where(F.col("_position").isin(list(positions))).collect()}
    return [found[p] for p in positions]
