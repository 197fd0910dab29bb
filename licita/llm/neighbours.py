"""Nearest neighbours by cosine: stable projections, kd-trees and a chi-square stopping test.

Vectors of length one are projected onto a few random normal directions. For two vectors at
distance d, the squared distance of their projections is d squared times a
chi-square variable. A kd-tree over the projections gives candidates from
near to far, in batches that grow; each is verified with the original vectors, and the search for a
query ends when a neighbour closer than the worst one found would, with the wanted
confidence, have been met already. Leaves that lie beyond that distance are never opened.

Rows and queries meet in blocks of bounded size, so every row is indexed and no
task or driver holds all vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.llm.tables import read, staged

# Even, so that the chi-square distribution has a closed form.
DIRECTIONS = 24
CONFIDENCE = 0.95
LEAF = 32
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 50_000, 20_000


def chi_square_limit(confidence: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays under with this confidence."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < confidence else (low, x)
    return high


def _leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: halves along the widest side until they are small."""
    waiting, out = [rows], []
    while waiting:
        rows = waiting.pop()
        own = points[rows]
        width = own.max(axis=0) - own.min(axis=0)
        if len(rows) <= LEAF or not width.max():
            out.append(rows)
            continue
        order = np.argpartition(own[:, width.argmax()], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return out


class _Tree:
    """Vectors in the order of the leaves that their projections fall in."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
        points = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None] @ self.directions
        leaves = _leaves(points, np.arange(len(ids)))
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.squares = (self.points * self.points).sum(axis=1)
        self.sizes = np.array([len(leaf) for leaf in leaves])
        self.low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.array([points[leaf].max(axis=0) for leaf in leaves])

    def search(self, own: int, vector: np.ndarray, count: int, limit: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the `count` nearest vectors but `own`, and how many were verified."""
        length = np.sqrt((vector * vector).sum())
        place = vector / length @ self.directions
        boxes = (np.maximum(0, np.maximum(self.low - place, place - self.high)) ** 2).sum(axis=1)
        best_ids, best, verified = np.zeros(0, np.int64), np.zeros(0), 0

        def verify(rows: np.ndarray) -> float:
            """Keep the nearest rows, and tell how far away a projection may be that is still worth verifying."""
            nonlocal best_ids, best, verified
            rows = rows[self.ids[rows] != own]
            # Summed row by row, so that equal vectors have equal scores.
            scores = np.einsum("ij,j->i", self.vectors[rows], vector) / (self.lengths[rows] * length)
            best_ids, best = np.concatenate([best_ids, self.ids[rows]]), np.concatenate([best, scores])
            top = np.lexsort((best_ids, -best))[:count]
            best_ids, best, verified = best_ids[top], best[top], verified + len(rows)
            return limit * max(0.0, 2 - 2 * best[-1]) + 1e-12 if len(best) == count else np.inf

        order = np.argsort(boxes)
        first = np.zeros(len(boxes), bool)
        first[order[: np.searchsorted(np.cumsum(self.sizes[order]), count + 1) + 1]] = True
        reach = verify(np.flatnonzero(np.repeat(first, self.sizes)))
        rows = np.flatnonzero(np.repeat(~first & (boxes <= reach), self.sizes))
        away, step = self.squares[rows] - 2 * (self.points @ place)[rows] + place @ place, LEAF
        while True:
            rows, away = rows[away <= reach], away[away <= reach]
            if not len(rows):
                return best_ids, best, verified
            last = min(step, len(rows)) - 1
            near = away <= np.partition(away, last)[last]
            reach, step = verify(rows[near]), step * 2
            rows, away = rows[~near], away[~near]


def _search(count: int, confidence: float):
    limit = chi_square_limit(confidence, DIRECTIONS)

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The `count` nearest rows of a block for each query of a block."""
        out: list[tuple[int, int, float, int]] = []
        if len(queries) and len(rows):
            q, x = (np.asarray(t["v"].combine_chunks().values).reshape(len(t), -1).astype(float) for t in (queries, rows))
            tree = _Tree(np.asarray(rows["id"]), x)
            for own, vector in zip(queries["id"].to_pylist(), q, strict=True):
                ids, scores, verified = tree.search(own, vector, count, limit)
                # The first row of a search carries its count.
                out += [(own, int(i), float(s), 0 if at else verified) for at, (i, s) in enumerate(zip(ids, scores, strict=True))]
        kinds = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("verified", pa.int64())]
        return pa.table({n: pa.array([r[i] for r in out], k) for i, (n, k) in enumerate(kinds)})

    return search


def nearest(vectors: DataFrame, is_query: Column, count: int = 5, confidence: float = CONFIDENCE) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id`, `score`: the `count` nearest other rows of each query row.

    `verified` tells how many rows the search compared with the query in full. `vectors` has `vec_id` and `embedding`. Equal scores go by vec_id. Vectors that are null, empty
    or zero, or hold null or non-finite components, take no part; vectors of different length
    are never compared. Rows that repeat a vec_id count once. An empty table gives an empty result.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").alias("id"), values.alias("v"), is_query.alias("asks"))
    rows = rows.where(usable).dropDuplicates(["id"]).withColumn("size", F.size("v"))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks, query_blocks = total // ROWS_PER_BLOCK + 1, asking // QUERIES_PER_BLOCK + 1
    of_row = F.pmod(F.xxhash64("id"), F.lit(row_blocks))
    of_query = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    queries = rows.where("asks").select("id", "v", "size", of_query.alias("q"), every(row_blocks).alias("r"))
    rows = rows.select("id", "v", "size", of_row.alias("r"), every(query_blocks).alias("q"))
    found = (
        queries.groupBy("size", "q", "r")
        .cogroup(rows.groupBy("size", "q", "r"))
        .applyInArrow(_search(count, confidence), "query_id long, vec_id long, score double, verified long")
    )
    # Written first: the search needs all its input columns, even where a caller only counts its rows.
    found = staged(found)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    verified = F.sum("verified").over(Window.partitionBy("query_id"))
    ranked = found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score", verified.alias("verified"))
    return ranked.where(F.col("rank") <= count)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
