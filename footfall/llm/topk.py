"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are rotated to the principal axes of the whole table, so that the first few
coordinates carry most of an inner product.  Each task walks through its share of the
vectors from long to short.  A block of vectors is skipped when its length alone rules
it out, and a single vector when its leading coordinates plus the Cauchy-Schwarz bound
on the rest do; only the remaining pairs are multiplied in full, on the exact values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.sources.tables import read_table

#: Queries and candidates that one task compares.
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192

#: Vectors compared at once within a task, and leading coordinates tried first.
STEP = 512
LEADING = 16


def quantised(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null, empty, or
    holds a null, NaN or infinite component."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0),
                  F.transform(doubles, lambda x: F.floor(x * scale).cast("long")))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthonormal axes of ``vector``, by falling share of the summed squares.

    Tasks add up their own matrix of coordinate products, so only matrices of the
    vectors' width reach the driver.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                block = np.stack(batch["vector"]).astype(float)
                total = total + block.T @ block
        if not np.isscalar(total):
            yield pd.DataFrame({"at": np.arange(total.size), "product": total.ravel()})

    sums = (vectors.select("vector").mapInPandas(products, "at long, product double")
            .groupBy("at").agg(F.sum("product").alias("product")).orderBy("at").toPandas())
    width = int(round(len(sums) ** 0.5))
    _, axes = np.linalg.eigh(sums["product"].to_numpy().reshape(width, width))
    return axes[:, ::-1]


class _Best:
    """The k best candidates of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    @property
    def worst(self) -> np.ndarray:
        return self.scores[:, -1]

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add candidates: ``scores`` and ``ids`` at query ``rows``."""
        k = self.scores.shape[1]
        touched = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(touched, k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, rows))
        starts = np.searchsorted(rows[order], touched)
        best = order[starts[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = scores[best], ids[best]


def _search_block(queries: pd.DataFrame, candidates: pd.DataFrame, axes: np.ndarray,
                  k: int) -> pd.DataFrame:
    """Top k of ``candidates`` for each of ``queries`` (``vec_id``, ``vector``)."""
    q = np.stack(queries["vector"]).astype(float)
    x = np.stack(candidates["vector"]).astype(float)
    lengths = np.linalg.norm(x, axis=1)
    order = np.argsort(-lengths, kind="stable")
    x, lengths = x[order], lengths[order]
    q_ids, x_ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()[order]
    q_turned, x_turned = q @ axes, x @ axes
    lead = min(LEADING, x.shape[1])
    q_rest = np.linalg.norm(q_turned[:, lead:], axis=1)
    x_rest = np.linalg.norm(x_turned[:, lead:], axis=1)
    q_length = np.linalg.norm(q, axis=1)

    best = _Best(len(q), k)
    for start in range(0, len(x), STEP):
        part = slice(start, start + STEP)
        # Half a unit covers rounding: all true products are whole numbers.
        open_queries = np.flatnonzero(q_length * lengths[start] + 0.5 >= best.worst)
        if not len(open_queries):
            break
        bound = (q_turned[open_queries, :lead] @ x_turned[part, :lead].T
                 + np.outer(q_rest[open_queries], x_rest[part]))
        possible = ((bound + 0.5 >= best.worst[open_queries, None])
                    & (q_ids[open_queries, None] != x_ids[None, part]))
        rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        if not len(rows):
            continue
        full = q[open_queries[rows]] @ x[start + columns].T
        good = possible[np.ix_(rows, columns)] & (full >= best.worst[open_queries[rows], None])
        r, c = np.nonzero(good)
        if len(r):
            best.offer(open_queries[rows[r]], full[r, c], x_ids[start + columns[c]])
    found = np.isfinite(best.scores)
    rows = np.nonzero(found)[0]
    return pd.DataFrame({"query_id": q_ids[rows], "vec_id": best.ids[found],
                         "score": best.scores[found].astype(np.int64)})


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both tables have ``vec_id`` and ``vector`` (whole numbers, one width throughout).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id, and a vector never finds rows with its own id.  Rows with a null id or vector take
    no part; repeated rows count once.  Other columns are ignored.

    Queries meet candidates block by block; each block returns its own ``k`` best per
    query, and the blocks' results are merged.
    """
    queries, candidates = [
        df.select("vec_id", "vector").dropna().distinct() for df in (queries, candidates)]
    n_queries, n_candidates = queries.count(), candidates.count()
    if not n_queries or not n_candidates:
        return candidates.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                                 F.lit(0).cast("long").alias("score")).limit(0)
    axes = queries.sparkSession.sparkContext.broadcast(principal_axes(candidates))
    q_blocks = -(-n_queries // QUERY_BLOCK)
    c_blocks = -(-n_candidates // CANDIDATE_BLOCK)
    block = F.xxhash64("vec_id", "vector")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = (queries.withColumn("q_block", F.pmod(block, F.lit(q_blocks)).cast("int"))
            .withColumn("c_block", every(c_blocks)))
    right = (candidates.withColumn("c_block", F.pmod(block, F.lit(c_blocks)).cast("int"))
             .withColumn("q_block", every(q_blocks)))

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _search_block(q, x, axes.value, k)

    found = (left.groupBy("q_block", "c_block").cogroup(right.groupBy("q_block", "c_block"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all ``embeddings`` for each whose id is divisible by 20."""
    vectors = (read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
               .select("vec_id", quantised(F.col("embedding")).alias("vector")))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors)
