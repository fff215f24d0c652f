"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits are found through counts of set bits. Cut into 32 segments of two bits, a fingerprint
becomes a point of 32 counts from 0 to 2, and the Manhattan distance of two points is never above the number of
bits in which the fingerprints differ. The segments form ``max_bits + 2`` groups. Points within ``max_bits`` agree
in at least two whole groups, so the grid has a cell for each pair of groups and each value of their counts; points
that share no cell are never compared. Those that do are checked by Manhattan distance, then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components, join_groups, with_group_value
from tidewater.llm.storage import free_name, stored
from tidewater.llm.texts import mix, text_runs, words

SEGMENTS = 32
#: Points of one cell that are compared in one go; a fuller cell is cut into chunks, and each pair of chunks meets.
CHUNK = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_EVEN = np.uint64(0x5555555555555555)


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int, seed: int = 42) -> np.ndarray:
    """SimHash of each text over its ``shingle``-word runs, repeats included, hashed by XXH64.

    A bit is set if over half of the hashes have it. A text with fewer words has one shingle of all; one without words
    has the fingerprint 0.
    """
    data = _LOWER[data]
    starts, ends, index = words(data, offsets)
    counts = np.diff(index)
    result = np.zeros(len(counts), np.uint64)
    if not len(starts):
        return result
    gaps = np.setdiff1d(np.arange(len(starts)), index[1:][counts > 0] - 1, assume_unique=True)
    keep = np.zeros(len(data), bool)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    keep[:] = np.cumsum(inside[:-1], dtype=np.int8)
    keep[ends[gaps]] = True
    data[ends[gaps]] = 0x20
    text = data[keep].tobytes()
    moved = np.concatenate([[0], np.cumsum(keep)])
    starts, ends = moved[starts], moved[ends]

    filled = np.flatnonzero(counts)
    shingles = np.maximum(counts[filled] - shingle + 1, 1)
    begins = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(begins[-1]) + np.repeat(index[filled] - begins[:-1], shingles)
    last = np.minimum(first + shingle, np.repeat(index[filled] + counts[filled], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], seed) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                         np.uint64, len(first))
    found = np.zeros(len(filled), np.uint64)
    pair = np.uint64((1 << 32) + 1)
    for bit in range(32):
        both = np.add.reduceat((hashes >> np.uint64(bit)) & pair, begins[:-1])
        low, high = both & np.uint64(0xFFFFFFFF), both >> np.uint64(32)
        found |= (low * 2 > shingles).astype(np.uint64) << np.uint64(bit)
        found |= (high * 2 > shingles).astype(np.uint64) << np.uint64(bit + 32)
    result[filled] = found
    return result


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprints(data, offsets, shingle) for _, _, data, offsets in text_runs(batch["text"])]
        values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
        keys = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), pa.array(values)], [*keys, "bits"])


def _counts(bits: np.ndarray) -> np.ndarray:
    """The number of set bits in every two-bit segment, left in its place."""
    return (bits & _EVEN) + ((bits >> np.uint64(1)) & _EVEN)


def _cells(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """One row for each fingerprint and pair of groups of segments: the cell that it falls into."""
    edges = [2 * (SEGMENTS * g // (max_bits + 2)) for g in range(max_bits + 3)]
    groups = [np.uint64((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    for batch in batches:
        bits = np.asarray(batch["bits"]).view(np.uint64)
        counts = _counts(bits)
        for n, (one, other) in enumerate(combinations(groups, 2)):
            cell = mix((counts & (one | other)) ^ mix(np.full(1, n + 1, np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), batch["bits"]], ["cell", "bits"])


def _near(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether pairs differ in at most ``max_bits`` bits, after the cheaper bound on their segments' counts."""
    a, b = _counts(one), _counts(other)
    # A count differs by 2 where one segment is 00 and the other 11, else by 1 where the parities differ.
    odd = (a ^ b) & _EVEN
    two = ((a ^ b) >> np.uint64(1)) & _EVEN & ~odd
    bound = np.bitwise_count(odd) + 2 * np.bitwise_count(two)
    return (bound <= max_bits) & (np.bitwise_count(one ^ other) <= max_bits)


def _links_in_cells(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each cell; rows arrive sorted by cell and part.

    Only links that join two groups still apart are returned, so a cell gives fewer links than it has members.
    """
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        new = (frame["cell"].diff().ne(0) | frame["part"].diff().ne(0)).to_numpy()
        start = int(np.flatnonzero(new)[-1]) if len(frame) else 0
        held = frame.iloc[start:]
        if start:
            yield _links(frame.iloc[:start], new[:start], max_bits)
    if held is not None and len(held):
        new = np.zeros(len(held), bool)
        new[0] = True
        yield _links(held, new, max_bits)


def _links(frame: pd.DataFrame, new: np.ndarray, max_bits: int) -> pd.DataFrame:
    bits = frame["bits"].to_numpy().view(np.uint64)
    group = np.cumsum(new)
    label = np.arange(len(bits))
    found_a, found_b = [], []
    rows, step = np.arange(len(bits)), 1
    while True:
        rows = rows[rows + step < len(bits)]
        rows = rows[group[rows] == group[rows + step]]
        if not len(rows):
            break
        apart = rows[label[rows] != label[rows + step]]
        apart = apart[_near(bits[apart], bits[apart + step], max_bits)]
        if len(apart):
            found_a.append(bits[apart])
            found_b.append(bits[apart + step])
            _join(label, apart, apart + step)
        step += 1
    none = np.zeros(0, np.uint64)
    return pd.DataFrame({"a": np.concatenate([none, *found_a]).view(np.int64),
                         "b": np.concatenate([none, *found_b]).view(np.int64)})


def _join(label: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give linked members one label, the smallest of theirs; every label names a member that bears it."""
    while True:
        a, b = label[one], label[other]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while True:
            deeper = label[label]
            if (deeper == label).all():
                break
            label[:] = deeper


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of the column ``bits`` within ``max_bits`` of each other.

    A link may be left out where other links already join the same two, so the connected groups are complete.
    """
    cells = distinct.select("bits").mapInArrow(partial(_cells, max_bits=max_bits), "cell bigint, bits bigint")
    cells = stored(cells, "cells")
    full = (cells.groupBy("cell").count().where(F.col("count") > CHUNK)
            .select("cell", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")))
    cells = cells.join(stored(full, "full-cells"), "cell", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("bits", F.lit("chunk")), F.col("chunks")).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.least(own, other) * F.col("chunks") + F.greatest(own, other))
    dealt = (cells.select("cell", F.explode(parts).alias("part"), "bits")
             .repartition("cell", "part").sortWithinPartitions("cell", "part"))
    return dealt.mapInPandas(partial(_links_in_cells, max_bits=max_bits), "a bigint, b bigint").distinct()


def _grouped(texts: DataFrame, rank: Column, shingle: int, max_bits: int) -> DataFrame:
    """The long columns of ``texts`` beside ``text``, with ``bits`` and the ``lowest`` rank in the row's group."""
    keys = ", ".join(f"{name} bigint" for name in texts.columns if name != "text")
    prints = stored(texts.mapInArrow(partial(_fingerprint_batches, shingle=shingle), f"{keys}, bits bigint"),
                    "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min(rank).alias("own"), F.count("*").alias("n_rows")),
                      "distinct-fingerprints")
    # Fingerprints without links to others stand for themselves.
    groups = components(near_fingerprints(distinct, max_bits))
    labelled = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    labelled = stored(labelled.withColumn("component", F.coalesce("component", "bits")), "labelled-fingerprints")
    named = with_group_value(labelled.withColumnRenamed("n_rows", "copies"), "component", F.min("own"), "lowest")
    named = stored(named.select("bits", "lowest", F.col("copies").alias("n_rows")), "components")
    return join_groups(prints, named, "bits")


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``bits`` (the fingerprint as a signed long) and ``component_id``, the smallest id in the group.
    A-Z are lower-cased first. Null and empty texts have the fingerprint 0 and are linked like any other. Rows without
    an id belong to their group but never name it.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return _grouped(texts, F.col("doc_id"), shingle, max_bits).select(
        "doc_id", "bits", F.col("lowest").alias("component_id"))


def keep_first_copies(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, one row with the smallest id stays.

    A row without an id stays only if its whole group has none. Rows are told apart by a number that is stored with them,
    so ids may be missing or repeated.
    """
    row = free_name(documents.columns, "row")
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    texts = numbered.select(F.col(row).alias("_row"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    copies = _grouped(texts, rank, shingle, max_bits).where("_row <> lowest._row").select(F.col("_row").alias(row))
    return numbered.join(copies, row, "left_anti").drop(row)
