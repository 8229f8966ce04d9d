"""Mix sources to target weights by Sainte-Lague apportionment.

The mix is dealt out in blocks of equally many words. Sources get whole
numbers of blocks by highest quotients, target / (2 k - 1) for a source's
k-th block, and pass them on to their shards in the same way. A shard then
takes its blocks from the front of its documents in a seeded order, starting
over for a second pass. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def apportion(units: DataFrame, group: Sequence[str], share: str, seats: str) -> DataFrame:
    """Add ``quota``: each unit's part of its group's ``seats``, by Sainte-Lague.

    ``seats`` is equal within a group. Most seats follow from the shares alone;
    only the last few of each unit compete by their quotients. Ties go to the
    smaller ``unit``. Units without a share get no seat.
    """
    within = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    part = F.try_divide(F.col(share), F.sum(share).over(within))  # null if nobody has a share
    sized = units.withColumn("_fair", F.coalesce(part * F.col(seats), F.lit(0.0))).withColumn(
        "_slack", F.ceil(F.coalesce(part, F.lit(0.0)) * F.count("*").over(within)) + 2
    )
    sure = sized.withColumn("_sure", F.greatest(F.lit(0), F.floor("_fair") - F.col("_slack")).cast("long"))
    rest = sure.withColumn("_rest", F.col(seats) - F.sum("_sure").over(within))
    seat = F.explode(F.sequence(F.col("_sure") + 1, F.col("_sure") + 2 * F.col("_slack") + 1))
    claims = rest.where(F.col(share) > 0).select(*group, "unit", "_rest", share, seat.alias("_k"))
    best = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy(
        (F.col(share) / (2 * F.col("_k") - 1)).desc(), "unit", "_k"
    )
    won = claims.withColumn("_place", F.row_number().over(best)).where("_place <= _rest")
    extra = won.groupBy(*group, "unit").agg(F.count("*").alias("_extra"))
    return (
        sure.join(extra, [*group, "unit"], "left")
        .withColumn("quota", F.col("_sure") + F.coalesce("_extra", F.lit(0)))
        .drop("_fair", "_slack", "_sure", "_extra")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Weights go to the sources by code point, null last, over and over. Together
    the targets are ``share`` of all sizes; none is above ``most`` times its
    source's size, and what it would exceed that by goes to the others by weight.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").isNull(), "source"))
    listed = sizes.withColumn("unit", place.cast("long")).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("unit") - 1) % len(weights) + 1).cast("int"))
    )
    # Sources in the order in which they reach their limit as the common level rises.
    full = F.col("source_size") * float(most)
    onward = every.orderBy(full / F.col("_weight"), "unit").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(every)
    before = total * float(most) - F.sum(full).over(onward)
    level = (total * float(share) - before) / F.sum("_weight").over(onward)
    levelled = listed.withColumn("_level", F.when(level <= full / F.col("_weight"), level))
    reached = F.coalesce(F.max("_level").over(every) * F.col("_weight"), full)
    return levelled.withColumn("target", F.least(full, reached).cast("double")).drop("_weight", "_level")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    block_words: int = 10,
    shard_words: int = 1_000_000,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns (id, size, source_size, target, taken) for each row. A null text
    has size 0; null is a source of its own, the last. No document is taken
    more than ``most`` times. Equal input and seed give an equal mix. A large
    source is split into shards of about ``shard_words`` words, so no task
    holds a whole source.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words: Column = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    quotas = apportion(targets.withColumn("_blocks", blocks), [], "target", "_blocks").select(
        "source", "source_size", "target", F.col("unit").alias("place"), F.col("quota").alias("blocks")
    ).checkpoint()

    pieces = F.ceil(F.col("source_size") / shard_words) + 1
    dealt = (
        sized.alias("d")
        .join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")))
        .select("id", "size", "source_size", "target", "place", "blocks", F.pmod(F.xxhash64(F.lit(seed), "id"), pieces).alias("unit"))
    )
    shards = dealt.groupBy("place", "unit", "blocks").agg(F.sum("size").alias("shard_size"))
    given = apportion(shards, ["place"], "shard_size", "blocks").select("place", "unit", "shard_size", "quota")
    order = Window.partitionBy("place", "unit").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size")
    words_taken = F.least(F.col("quota") * block_words, F.col("shard_size") * most)
    passes = F.coalesce(F.floor(F.try_divide(words_taken, F.col("shard_size"))), F.lit(0)).cast("long")
    left = words_taken - passes * F.col("shard_size")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("_start")))
    return (
        dealt.join(given, ["place", "unit"])
        .withColumn("_start", start)
        .select(F.col("id").alias(id_col), "size", "source_size", "target", (passes * F.col("size") + last).cast("long").alias("taken"))
    )
