"""Exact nearest vectors by inner product, through approximations that bound it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

#: Vectors and queries that meet in one task.
VECTORS, QUERIES = 8192, 1024
#: Width of a cell on each axis, in units of the whole-number vectors.
CELL = 4

FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_numbers(embedding: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    wide = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale).cast("bigint")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, cell: int) -> pd.DataFrame:
    """The best ``k`` vectors of one block for each query of another.

    The cells of all vectors give bounds of every score. Exact vectors are then read from the highest upper bound down,
    until the next bound is below the kth score.
    """
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    width = max(map(len, [*queries["vector"], *vectors["vector"]]))
    vectors = vectors.sort_values("vec_id")
    ids, exact = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"], width)
    asked, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width)
    largest = float(np.abs(exact).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * max(width, 1)
    kind = np.float64 if largest < 2 ** 52 else np.int64
    corners = (exact // cell * cell).astype(kind).T
    found = []
    for begin in range(0, len(asked), 128):
        part = wanted[begin:begin + 128]
        corner = part.astype(kind) @ corners
        above = (cell - 1) * np.maximum(part, 0).sum(axis=1)
        below = (cell - 1) * np.minimum(part, 0).sum(axis=1)
        for query, own, bound, up, down in zip(part, asked[begin:], corner, above, below):
            others = np.ones(len(ids), bool)
            others[np.searchsorted(ids, own):np.searchsorted(ids, own, "right")] = False
            rows = np.flatnonzero(others)
            if len(rows) > k:
                sure = np.partition(bound[rows], len(rows) - k)[len(rows) - k] + down
                rows = rows[bound[rows] + up >= sure]
            rows = rows[np.argsort(-bound[rows], kind="stable")]
            scores, read = np.zeros(0, np.int64), 0
            while read < len(rows):
                if len(scores) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] > bound[rows[read]] + up:
                    break
                more = rows[read:read + 4 * k]
                scores = np.append(scores, exact[more] @ query)
                read += len(more)
            best = np.lexsort((ids[rows[:read]], -scores))[:k]
            found.append((np.full(len(best), own), ids[rows[best]], scores[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, cell: int = CELL) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product, ties to the smaller id.

    Vectors (``vec_id``, ``embedding``) are first turned into whole numbers. Rows with null or non-finite components, or
    without an id, take no part; shorter vectors are filled up with zeros. A row never matches rows of its own id. Vectors
    and queries meet in blocks of bounded size. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("bigint"), whole_numbers(F.col("embedding"), scale).alias("vector"),
                                 is_query.alias("asks")).where("vec_id is not null and vector is not null"), "vectors")
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, blocks = -(-count // VECTORS) or 1, -(-asking // QUERIES) or 1
    part, block = (F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(m)).cast("int")
                   for n, m in (("part", parts), ("block", blocks)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("vec_id", "vector", block.alias("block"), every(parts).alias("part"))
    dealt = rows.select("vec_id", "vector", part.alias("part"), every(blocks).alias("block"))
    found = asked.groupBy("part", "block").cogroup(dealt.groupBy("part", "block")).applyInPandas(
        lambda queries, others: _search(queries, others, k, cell), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
