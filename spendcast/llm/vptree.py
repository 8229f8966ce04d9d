"""Nearest vectors by cosine, with one vantage-point tree per shard.

Unit vectors' distances obey the triangle inequality, so a query whose
distance to a vantage point lies far enough from the median there can skip one
half of that point's vectors. The margin is multiplied by ``relax``: at 1 the
search is exact, above it more is skipped. Every query of a block visits every
shard, and the shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import ensure_checkpoint_dir

LEAF = 128
#: More vectors than asked for are held until their exact scores decide.
SPARE = 4
#: Distances closer than this may belong to equal scores: rounding moves small distances by that much.
TIE = 1e-7


class VantageTree:
    """A vantage-point tree over unit vectors, built and searched for many queries at once."""

    def __init__(self, unit: np.ndarray):
        self.unit = unit
        self.nodes: list[tuple] = []
        self.root = self._build(np.arange(len(unit)))

    def _build(self, members: np.ndarray) -> int:
        if len(members) <= LEAF:
            self.nodes.append((members,))
            return len(self.nodes) - 1
        point, others = members[0], members[1:]
        away = self._distances(self.unit[point][None, :], self.unit[others])[0]
        order = np.argsort(away, kind="stable")
        half = len(order) // 2
        near, far = order[:half], order[half:]
        inner, outer = self._build(others[near]), self._build(others[far])
        self.nodes.append((point, away[near[-1]], away[far[0]], inner, outer))
        return len(self.nodes) - 1

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))

    def nearest(self, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """For each query the indexes and distances of its ``k`` nearest found, nearest first, padded with -1 and infinity."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)
        slack = 1e-7  # rounding never skips a half that holds an equal distance

        def offer(rows: np.ndarray, members: np.ndarray, away: np.ndarray) -> None:
            all_away = np.concatenate([best[rows], away], axis=1)
            all_members = np.concatenate([found[rows], np.broadcast_to(members, away.shape)], axis=1)
            order = np.argsort(all_away, axis=1, kind="stable")[:, :k]
            best[rows] = np.take_along_axis(all_away, order, axis=1)
            found[rows] = np.take_along_axis(all_members, order, axis=1)

        def visit(node: int, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if len(self.nodes[node]) == 1:
                members = self.nodes[node][0]
                if len(members):
                    offer(rows, members, self._distances(queries[rows], self.unit[members]))
                return
            point, inside, outside, inner, outer = self.nodes[node]
            away = self._distances(queries[rows], self.unit[point][None, :])
            offer(rows, np.array([point]), away)
            away = away[:, 0]
            closer = away <= (inside + outside) / 2
            visit(inner, rows[closer])
            visit(outer, rows[~closer])
            reach = best[rows, -1] + slack
            visit(outer, rows[closer & ((outside - away) * relax <= reach)])
            visit(inner, rows[~closer & ((away - inside) * relax <= reach)])

        visit(self.root, np.arange(len(queries)))
        return found, best

    def nearest_with_ties(self, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and index: the ``k`` nearest of each query and all that are as near as the last of them."""
        pairs = []
        rows, wanted = np.arange(len(queries)), k + SPARE
        while len(rows):
            found, away = self.nearest(queries[rows], wanted, relax)
            # All ties are in if the last one found is farther than the k-th, or if there is no more to find.
            done = (away[:, -1] > away[:, k - 1] + TIE) | (wanted >= len(self.unit))
            query, place = np.nonzero((found >= 0) & done[:, None])
            pairs.append((rows[query], found[query, place]))
            rows, wanted = rows[~done], min(4 * wanted, len(self.unit))
        query, entry = (np.concatenate(x) for x in zip(*pairs, strict=True))
        order = np.argsort(query, kind="stable")
        return query[order], entry[order]


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision and always summed in the same order."""
    return np.sum(a * b, axis=1) / (np.sqrt(np.sum(a * a, axis=1)) * np.sqrt(np.sum(b * b, axis=1)))


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> pa.Table:
    """The ``k`` nearest of one shard for each query, its own row left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order] + 0.0
    # Equal vectors are one entry of the tree, which stands for its k + 1 smallest ids: no more can be among the k nearest.
    _, first, copy_of = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(), return_index=True, return_inverse=True)
    by_entry = np.argsort(copy_of, kind="stable")
    starts = np.searchsorted(copy_of[by_entry], np.arange(len(first) + 1))
    scaled = vectors[first] / np.abs(vectors[first]).max(axis=1, keepdims=True)
    tree = VantageTree(scaled / np.linalg.norm(scaled, axis=1, keepdims=True))
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    query, entry = tree.nearest_with_ties(scaled / np.linalg.norm(scaled, axis=1, keepdims=True), k + 1, relax)
    take = np.minimum(starts[entry + 1] - starts[entry], k + 1)
    query = np.repeat(query, take)
    within = np.arange(len(query)) - np.repeat(np.cumsum(take) - take, take)
    row = by_entry[np.repeat(starts[entry], take) + within]
    other = ids[row] != query_ids[query]
    query, row = query[other], row[other]
    score = _cosines(queries[query], vectors[row])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    query, row, score = query[rank < k], row[rank < k], score[rank < k]
    return pa.table({"query_id": query_ids[query], "vec_id": ids[row], "score": score})


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relax: float = 1.0,
    shard_rows: int = 8192,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` by cosine for each row of ``queries``, other than itself.

    Returns (query_id, rank, vec_id, score), nearest first, ties to the smaller
    id, and fewer rows where there are fewer candidates. Ids are whole numbers.
    Vectors that are null, zero, or hold a null or a value that is not finite
    take no part; vectors of different lengths are never compared. Repeated rows count
    each; a query id that is there twice gets the nearest of both its vectors in one list.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
            F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0)
        )

    def blocks(df: DataFrame, rows: int) -> DataFrame:
        """The vectors packed into blocks of about ``rows``, numbered from 0 within each length."""
        kept = df.withColumn("length", F.size("v"))
        parts = kept.groupBy("length").agg(F.ceil(F.count("*") / rows).alias("parts"))

        def pack(table: pa.Table) -> pa.Table:
            data = table["v"].combine_chunks()
            flat = data.flatten().to_numpy(zero_copy_only=False)
            ids = table["id"].to_numpy()
            first = {name: [table[name][0].as_py()] for name in ("length", "parts", "part")}
            return pa.table(
                {**first, "ids": [ids.tobytes()], "vectors": [flat.astype(np.float64).tobytes()]},
                schema=pa.schema([("length", pa.int32()), ("parts", pa.int64()), ("part", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())]),
            )

        dealt = kept.join(parts, "length").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        return dealt.groupBy("length", "part").applyInArrow(pack, "length int, parts long, part long, ids binary, vectors binary")

    shards = blocks(usable(vectors), shard_rows)
    asked = blocks(usable(queries), block_rows).selectExpr("length", "ids as query_ids", "vectors as queries")
    counts = shards.groupBy("length").agg(F.max("parts").alias("parts"))
    visits = asked.join(counts, "length").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = visits.drop("parts").join(shards.drop("parts"), ["length", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in range(batch.num_rows):
                ids, own, query_ids, asked = (np.frombuffer(batch.column(c)[x].as_py(), t) for c, t in (("ids", np.int64), ("vectors", np.float64), ("query_ids", np.int64), ("queries", np.float64)))
                length = batch.column("length")[x].as_py()
                yield from search_shard(ids, own.reshape(-1, length), query_ids, asked.reshape(-1, length), k, relax).to_batches()

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
