"""Approximate nearest neighbours by inner product, with collision-counting hashing.

Method: all vectors are projected on many random directions, and each direction keeps its projections sorted. A query
opens a window around its own projection in every direction. Windows widen together, and only the rows they newly
reach are counted (virtual rehashing: no table is built anew for a larger radius). A row within the radius is inside
most windows, so that each row whose number of collisions exceeds a threshold is verified with its original vector. The
search ends once the k-th best row lies within the radius. The threshold follows from how often a row at just
that distance falls into a window, so it holds for any number of rows; the share of true neighbours that it may miss
is ``miss``.

Largest inner product is turned into smallest distance by one more component, which gives all vectors the same length.

Vectors are dealt into blocks, each with its own sorted arrays, and every block is searched for every query. Blocks
and query groups are of bounded size; only each block's k best rows for a query are compared in the end.

Rows and values: a row takes no part if its id or vector is NULL, or if the vector is empty, zero or has NULL, NaN or
infinite components. Only vectors of equal length are compared. A query is never its own neighbour, nor is another row with
its id. Equal scores are ordered by id. Columns besides the two named are ignored.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.storage import materialise

DIRECTIONS = 64
#: Rows of a block and queries of a group, at most about.
BLOCK = 131_072
#: Rows of a block and queries of a group, at least about, when there are tasks to spare.
LEAST, ASKED = 32_768, 1_024
#: Radii as multiples of the vectors' length: from the first, each wider by the same factor, to the largest distance there is.
RADII = 0.25 * 1.08 ** np.arange(29)
#: Steps that a window widens at a time until k rows are known.
STRIDE = 4


def directions(dims: int, count: int) -> np.ndarray:
    """``count`` unit vectors, the same on every machine; as many as there are dimensions are orthogonal to each other."""
    rng = np.random.default_rng(dims)
    sets = [np.linalg.qr(rng.standard_normal((dims, dims)))[0].T for _ in range(-(-count // dims))]
    return np.concatenate(sets)[:count]


class Block:
    """Sorted projections of some vectors, all lengthened to ``length`` by one more component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float, miss: float):
        self.ids, self.vectors, self.length = ids, vectors, length
        scaled = vectors / length
        rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        self.directions = directions(vectors.shape[1] + 1, DIRECTIONS)
        projected = self.directions @ np.concatenate([scaled, rest[:, None]], axis=1).T
        self.order = np.argsort(projected, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        # A window reaches as far as the standard deviation of a projected difference at that radius.
        spread = np.random.default_rng(0).standard_normal((20_000, self.directions.shape[1]))
        inside = float(np.mean(spread[:, 0] ** 2 * spread.shape[1] <= (spread ** 2).sum(axis=1)))
        self.threshold = int(DIRECTIONS * inside + NormalDist().inv_cdf(miss) * (DIRECTIONS * inside * (1 - inside)) ** 0.5)

    def windows(self, queries: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows of a step begin and end, for every query and direction."""
        reach = RADII[step] / self.directions.shape[1] ** 0.5 if step < len(RADII) else 3.0
        return (np.stack([np.searchsorted(s, q - reach, "left") for s, q in zip(self.sorted, queries)], axis=1),
                np.stack([np.searchsorted(s, q + reach, "right") for s, q in zip(self.sorted, queries)], axis=1))

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the positions of its ``k`` best rows that were found, and their scores."""
        norms = np.linalg.norm(vectors, axis=1)
        projected = self.directions[:, :-1] @ (vectors / norms[:, None]).T
        steps, step = {}, 0
        found = []
        for i, (own, vector) in enumerate(zip(ids, vectors)):
            hits, open_ = np.zeros(len(self.ids), np.int64), self.ids != own
            rows, scores = np.empty(0, np.int64), np.empty(0)
            begin = end = np.zeros(len(self.order), int)  # what the windows held so far
            step = max(0, step - STRIDE)  # most queries end with a similar radius
            while True:
                if step not in steps:
                    steps[step] = self.windows(projected, step)
                begins, ends = steps[step][0][i], steps[step][1][i]
                if not end.any():
                    begin = end = begins
                new = [o[a:b] for o, a, b in zip(self.order, begins, begin)] + [o[a:b] for o, a, b in zip(self.order, end, ends)]
                begin, end = begins, ends
                hits += np.bincount(np.concatenate(new), minlength=len(hits))
                fresh = np.flatnonzero((hits >= self.threshold) & open_)
                open_[fresh] = False
                rows = np.concatenate([rows, fresh])
                scores = np.concatenate([scores, np.einsum("ij,j->i", self.vectors[fresh], vector)])
                if step == len(RADII):  # the windows held every row
                    break
                if len(rows) < k:
                    step = min(step + STRIDE, len(RADII))
                    continue
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
                radius = max(0.0, 2 - 2 * kth / (self.length * norms[i])) ** 0.5
                if radius <= RADII[step]:
                    break
                step = max(step + 1, int(np.searchsorted(RADII, radius)))
            best = np.lexsort((self.ids[rows], -scores))[:k]
            found.append((rows[best], scores[best]))
        return found


def _search_block(k: int, miss: float):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            block = Block(rows["id"].to_numpy(), np.stack(rows["vector"]).astype(float), float(rows["length"].iloc[0]), miss)
            queries = queries.sort_values(["id", "query"])
            for at in range(0, len(queries), 1024):
                some = queries.iloc[at:at + 1024]
                for number, own, (best, scores) in zip(some["query"], some["id"], block.search(
                        some["id"].to_numpy(), np.stack(some["vector"]).astype(float), k)):
                    out.append(pd.DataFrame({"query": number, "query_id": own, "vec_id": block.ids[best], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query", "query_id", "vec_id", "score"])
    return run


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col("vector")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    stored = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(stored).alias("vector"))
            .where(F.col("id").isNotNull() & vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0))
            .withColumn("dims", F.size("vector")))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, *, k: int = 20, miss: float = 0.05, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """For every row of ``queries``, its ``k`` rows of ``vectors`` with the largest inner products that the search
    found: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the original vectors."""
    spark = vectors.sparkSession
    vectors = materialise(_usable(vectors, id_col, vector_col), "vectors")
    queries = materialise(_usable(queries, id_col, vector_col).withColumn("query", F.monotonically_increasing_id()), "query-vectors")
    n, most = vectors.count(), queries.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-n // BLOCK), min(tasks, -(-n // LEAST)), 1)
    groups = max(-(-most // BLOCK), min(-(-tasks // blocks), -(-most // ASKED)), 1)

    lengths = vectors.groupBy("dims").agg(F.max(F.sqrt(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x))).alias("length"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = vectors.join(lengths, "dims").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", every(groups))
    asked = queries.withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    keys = ["dims", "block", "group"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        _search_block(k, miss), "query long, query_id long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
