"""Whiten embeddings by the leading components of their covariance.

The components come from contour integration (FEAST): the solutions of a few complex shifted systems around an interval
project onto the eigenvectors whose eigenvalues lie inside, a small dense problem in that subspace separates them, and
counts of positive and negative pivots tell how many there must be, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.vectors import whole_numbers

SCALE, OFFSET = 64, 1_000_000
#: Points of the quadrature on the upper half of a contour, and eigenvalues sought inside one contour at most.
POINTS, INSIDE = 12, 24

WHITENED = "vec_id bigint, deviation decimal(38,0), whitened array<double>"


def count_above(matrix: np.ndarray, bound: float) -> int:
    """Eigenvalues of a symmetric matrix above ``bound``: the positive pivots of ``matrix - bound`` (Sylvester's law)."""
    rest, above = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        own, (i, j) = int(np.argmax(np.diag(size))), np.unravel_index(np.argmax(size), size.shape)
        pair = [own] if size[own, own] >= 0.6 * size[i, j] else [i, j]
        if not size[i, j]:
            break
        block = rest[np.ix_(pair, pair)]
        above += int(block[0, 0] > 0) if len(pair) == 1 else 1  # a block of two has one eigenvalue of each sign
        others = np.delete(np.arange(len(rest)), pair)
        side = rest[np.ix_(others, pair)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in (low, high], rising, and their unit eigenvectors as columns."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    systems = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) for turn in turns]
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    best = (np.inf, None, None)
    for _ in range(60):
        projected = sum(w / 2 * (radius * turn * (system @ basis)).real for w, turn, system in zip(weights, turns, systems))
        frame = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(frame.T @ matrix @ frame)
        basis = frame @ turned
        inside = np.flatnonzero((values > low) & (values <= high))
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0.0)
        if len(inside) == count:
            if error >= best[0] / 2:
                break
            best = error, values[inside], basis[:, inside]
    if best[1] is None:
        raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues in ({low}, {high}]")
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues that are clearly above zero, falling, and their unit eigenvectors as columns."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * 1.01
    zero = top * len(matrix) * 1e-15
    wanted = min(k, count_above(matrix, zero)) if top else 0
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))

    def last_with(least: int) -> float:
        """The highest bound, nearly, that still has ``least`` eigenvalues above it."""
        low, high = zero, top
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= least else (low, middle)
        return low

    # Start midway between the last eigenvalue wanted and the next.
    kth, following = last_with(wanted), last_with(wanted + 1) if count_above(matrix, zero) > wanted else zero
    found, intervals = [], [((kth + following) / 2, top)]
    while intervals:
        low, high = intervals.pop()
        count = count_above(matrix, low) - count_above(matrix, high)
        if count > INSIDE and high - low > top * 1e-12:
            intervals += [(low, (low + high) / 2), ((low + high) / 2, high)]
        elif count:
            found.append(eigenpairs_between(matrix, low, high, count))
    values, vectors = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found], axis=1)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; one that is shorter than the others goes on with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.full((len(column), width), OFFSET, np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _sums(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = sum((_matrix(batch["x"], width).sum(axis=0) for batch in batches), np.zeros(width, np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["i", "total"])


def _products(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, project: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros((project.shape[1],) * 2)
    for batch in batches:
        centred = (n * _matrix(batch["x"], len(sums)) - sums) / n @ project
        total += centred.T @ centred
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["i", "products"])


def _add(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"i": parts["i"][:1], "products": [np.sum(sorted(map(tuple, parts["products"])), axis=0)]})


def covariance(fit: DataFrame, n: int, sums: np.ndarray, project: np.ndarray) -> np.ndarray:
    """The covariance of the vectors ``x`` in ``fit``, centred and then multiplied by ``project``; divisor ``n``.

    Every task returns one small matrix, and these are added up row by row.
    """
    parts = fit.select("x").mapInArrow(partial(_products, n=n, sums=sums, project=project), "i bigint, products array<double>")
    rows = parts.groupBy("i").applyInPandas(_add, "i bigint, products array<double>").toPandas().sort_values("i")
    return np.array(rows["products"].tolist()).reshape(project.shape[1], -1) / n


def _whiten(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, project: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        apart = n * _matrix(batch["x"], len(sums)) - sums
        if float(np.abs(apart).max(initial=0)) ** 2 * max(len(sums), 1) < 2 ** 62:
            deviation = pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
        else:  # whole numbers of any size
            deviation = pa.array([sum(v * v for v in row) for row in apart.tolist()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, pa.array(list(apart / n @ project), pa.list_(pa.float64()))],
                                         ["vec_id", "deviation", "whitened"])


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Project every embedding on the leading components of the covariance, scaled to unit variance.

    Embeddings (``vec_id``, ``embedding``) are first turned into whole numbers, 64 to a unit. The covariance is that of the
    distinct vectors, so copies weigh nothing. Returns one row for each embedding and component: ``vec_id``, ``component``
    (from 1, by falling eigenvalue), ``n`` (distinct vectors), ``deviation`` (squared distance from the mean times n squared,
    exact), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how far the whitened
    vectors' measured covariance is from the identity).

    Vectors that are null or hold a null or non-finite entry are left out; shorter ones go on with zeros. There are fewer
    components if the vectors vary in fewer directions, and no rows if they are all equal.
    """
    x = F.transform(whole_numbers(F.col("embedding"), SCALE), lambda v: v + OFFSET)
    rows = stored(embeddings.select(F.col("vec_id").cast("bigint"), x.alias("x")).where("x is not null"), "whole-embeddings")
    fit = stored(rows.select("x").distinct(), "distinct-embeddings")
    n, width = fit.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    totals = fit.mapInArrow(partial(_sums, width=width), "i bigint, total bigint").groupBy("i").agg(F.sum("total")).collect()
    sums = np.array([total for _, total in sorted(map(tuple, totals))], np.int64)
    values, vectors = np.zeros(0), np.zeros((width, 0))
    trace, error = 0.0, 0.0
    if n > 1 and width:
        spread = covariance(fit, n, sums, np.eye(width))
        values, vectors = leading_eigenpairs(spread, components)
        trace = float(np.trace(spread))
    project = vectors / np.sqrt(values)
    if len(values):
        error = float(np.abs(covariance(fit, n, sums, project) - np.eye(len(values))).max())
    found = rows.mapInArrow(partial(_whiten, n=n, sums=sums, project=project), WHITENED)
    explained = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
