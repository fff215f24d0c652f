"""Remove passages that repeat earlier text, whole windows of words at a time.

A count-min sketch finds the windows that may repeat, and only those are grouped exactly. The sketch counts anchors
instead of windows: a window's anchor is the run of ``window - 7`` words inside it with the smallest hash. Equal
windows have equal anchors, so an anchor's count is never below a window's, and neighbouring windows mostly share
one, which leaves a fifth as many to count. Sketch counters only ever run too high, so no repeated window is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import free_name
from tidewater.llm.texts import mix, span_hashes, text_runs, words

#: Sketch rows, and counters in each as a power of two: two bitmaps of 16 MB. They let few single windows through up to
#: some 10 GB of text; for more text, give ``sketch_bits`` what an executor can hold. Results never depend on it.
DEPTH = 2
SKETCH_BITS = 27
BLOCK_BITS = 20
#: Anchors that a task counts before it hands on its part of the sketch.
COUNTED = 2 << 20
#: Text whose windows are compared within a task before they are sent to others.
RUN_BYTES = 2 << 20
#: A window found this often in one run of texts is remembered for the task's next run.
FREQUENT = 8

WINDOWS = "bucket int, one binary, two binary, doc binary, crc binary, start binary, last binary"
SPANS = "doc_id bigint, crc bigint, first int, last int"


def _rolling(values: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    """A hash of each run of ``width`` values."""
    count = len(values) - width + 1
    result = np.zeros(count, np.uint64)
    for i in range(width):
        result *= np.uint64(multiplier)
        result += values[i:i + count]
    return mix(result)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value in each run of ``width`` values."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        right = values[step:] < values[:-step]
        values = np.where(right, values[step:], values[:-step])
        at = np.where(right, at[step:], at[:-step])
        span += step
    return at


class Windows:
    """All windows of a run of texts: first word, text, and the hash and place of the anchor."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        starts, ends, index = words(data, offsets)
        self.index = index
        self.hashes = span_hashes(data, starts, ends)
        self.first = self.text = self.place = np.zeros(0, np.int64)
        self.anchor = np.zeros(0, np.uint64)
        if len(starts) < window:
            return
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(index))
        inside = text[:len(text) - window + 1] == text[window - 1:]
        gram = max(1, window - 7)
        grams = _rolling(self.hashes, gram, 0xD6E8FEB86659FD93)
        self.first = np.flatnonzero(inside)
        self.text = text[self.first]
        self.place = _lowest(grams, window - gram + 1)[self.first]
        self.anchor = grams[self.place]


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64)


def _sketch_parts(batches: Iterator[pa.RecordBatch], window: int, bits: int) -> Iterator[pa.RecordBatch]:
    """A task's sketch: for each block of counters, those hit once and those hit more often."""
    found, count = [], 0

    def parts() -> Iterator[pa.RecordBatch]:
        anchors = np.concatenate(found)
        block = min(BLOCK_BITS, bits)
        for row in range(DEPTH):
            cells, counts = np.unique(_cells(anchors, row, bits), return_counts=True)
            edges = np.searchsorted(cells, np.arange((1 << bits - block) + 1) << block)
            low = (cells & ((1 << block) - 1)).astype("<u4")
            rows = [((row << bits - block) + b, low[i:j][counts[i:j] == 1].tobytes(), low[i:j][counts[i:j] > 1].tobytes())
                    for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
            numbers, once, more = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(once, pa.binary()),
                                              pa.array(more, pa.binary())], ["block", "once", "more"])

    for batch in batches:
        for _, _, data, offsets in text_runs(batch["text"]):
            w = Windows(data, offsets, window)
            if len(w.place):
                new = np.concatenate([[True], w.place[1:] != w.place[:-1]])
                found.append(w.anchor[new])
                count += len(found[-1])
            if count > COUNTED:
                yield from parts()
                found, count = [], 0
    if count:
        yield from parts()


def _merge_block(frame: pd.DataFrame, bits: int) -> pd.DataFrame:
    """One bit for each counter of a block: whether all tasks together hit it more than once."""
    once, twice = np.zeros(1 << min(BLOCK_BITS, bits), bool), np.zeros(1 << min(BLOCK_BITS, bits), bool)
    for cells in frame["once"]:
        cells = np.frombuffer(cells, "<u4")
        twice[cells] |= once[cells]
        once[cells] = True
    for cells in frame["more"]:
        twice[np.frombuffer(cells, "<u4")] = True
    return pd.DataFrame({"block": frame["block"].iloc[:1], "repeated": [np.packbits(twice, bitorder="little").tobytes()]})


def repeated_anchors(texts: DataFrame, window: int, bits: int = SKETCH_BITS) -> np.ndarray:
    """The merged sketch as bitmaps, one row for each hash: which counters have reached two."""
    parts = texts.select("text").mapInArrow(partial(_sketch_parts, window=window, bits=bits),
                                            "block int, once binary, more binary")
    merged = parts.groupBy("block").applyInPandas(lambda rows: _merge_block(rows, bits), "block int, repeated binary")
    block = 1 << max(min(BLOCK_BITS, bits) - 3, 0)
    sketch = np.zeros(DEPTH << (bits - 3), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row["block"] * block:(row["block"] + 1) * block] = np.frombuffer(row["repeated"], np.uint8)
    return sketch.reshape(DEPTH, -1)


def _earliest(columns: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the index of the equal one that starts first, and whether that is another place than its own.

    First means in the smallest document, or before the others in the same one.
    """
    order = np.lexsort((columns["start"], columns["crc"], columns["doc"], columns["two"], columns["one"]))
    one, two = columns["one"][order], columns["two"][order]
    new = np.ones(len(order), bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    head = np.zeros(len(order), np.int64)
    head[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return head, np.any([columns[c] != columns[c][head] for c in ("doc", "crc", "start")], axis=0)


def _covered(doc: np.ndarray, crc: np.ndarray, start: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """The spans of words that windows cover together."""
    order = np.lexsort((start, crc, doc))
    doc, crc, start = doc[order], crc[order], start[order]
    new = np.ones(len(start) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (crc[1:] != crc[:-1]) | (np.diff(start) > window)
    edges = np.flatnonzero(new)
    heads = edges[:-1]
    return {"doc": doc[heads], "crc": crc[heads], "start": start[heads], "last": start[edges[1:] - 1] + np.int32(window)}


def _repeated_windows(batches: Iterator[pa.RecordBatch], window: int, bits: int, buckets: int,
                      sketch: Broadcast) -> Iterator[pa.RecordBatch]:
    """The windows that may repeat, by bucket of their anchor.

    Of equal windows in a run of texts, only the first still has to be compared with others. The rest are known repeats:
    they go as finished spans, to any bucket. Frequent windows are remembered from run to run, so a passage that a
    third of all documents share gives its bucket little more than one row for each task.
    """
    frequent = None
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for low, high, data, offsets in text_runs(batch["text"], RUN_BYTES):
            w = Windows(data, offsets, window)
            keep = np.ones(len(w.first), bool)
            for row, repeated in enumerate(sketch.value):
                cells = _cells(w.anchor, row, bits)
                keep &= (repeated[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
            if not keep.any():
                continue
            crcs = np.array([zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:])], np.uint32)
            text, first = w.text[keep], w.first[keep]
            columns = {"one": _rolling(w.hashes, window, 0xA0761D6478BD642F)[first],
                       "two": (_rolling(w.hashes, window, 0xE7037ED1A0B428DB)[first] >> np.uint64(32)).astype("<u4"),
                       "doc": ids[low:high][text], "crc": crcs[text], "start": (first - w.index[text]).astype("<i4"),
                       "bucket": (w.anchor[keep] % np.uint64(buckets)).astype(np.int32)}
            sent = 0
            if frequent:
                sent = len(frequent["one"])
                columns = {name: np.concatenate([frequent[name], values]) for name, values in columns.items()}
            head, later = _earliest(columns)
            often = np.flatnonzero(np.bincount(head) >= FREQUENT)
            frequent = {name: values[often] for name, values in columns.items()}

            rows = []
            bucket = columns.pop("bucket")
            unsure = sent + np.flatnonzero(head[sent:] == np.arange(sent, len(head)))
            unsure = unsure[np.argsort(bucket[unsure], kind="stable")]
            edges = np.flatnonzero(np.diff(bucket[unsure], prepend=-1, append=-1)) if len(unsure) else []
            for i, j in zip(edges, edges[1:]):
                part = unsure[i:j]
                rows.append((int(bucket[part[0]]), *(values[part].tobytes() for values in columns.values()), b""))
            known = sent + np.flatnonzero(later[sent:])
            if len(known):
                spans = _covered(*(columns[name][known] for name in ("doc", "crc", "start")), window)
                rows.append((int(crcs[0]) % buckets, b"", b"", *(values.tobytes() for values in spans.values())))
            if rows:
                numbers, *blobs = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)],
                    ["bucket", *columns, "last"])


def _repeated_spans(frame: pd.DataFrame, window: int) -> pd.DataFrame:
    """The spans of words that a bucket's repeated windows cover, and those that were known before."""
    kinds = {"one": "<u8", "two": "<u4", "doc": "<i8", "crc": "<u4", "start": "<i4", "last": "<i4"}
    known = frame["last"].map(len) > 0

    def arrays(rows: pd.DataFrame) -> dict[str, np.ndarray]:
        return {name: np.frombuffer(b"".join(rows[name]), kind) for name, kind in kinds.items()}

    unsure, spans = arrays(frame[~known]), arrays(frame[known])
    _, later = _earliest(unsure)
    found = _covered(*(unsure[name][later] for name in ("doc", "crc", "start")), window)
    doc, crc, first, last = (np.concatenate([found[name], spans[name]]) for name in found)
    return pd.DataFrame({"doc_id": doc, "crc": crc.astype(np.int64), "first": first, "last": last})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the given spans of words out of each text, with the white space after them."""
    for batch in batches:
        spans = batch["spans"].fill_null([]) if batch["spans"].null_count else batch["spans"]
        at, flat = np.asarray(spans.offsets, np.int64), spans.values
        firsts, lasts = np.asarray(flat.field("first"), np.int64), np.asarray(flat.field("last"), np.int64)
        texts, counts, removed = [], [], []
        for low, high, data, offsets in text_runs(batch["text"]):
            starts, _, index = words(data, offsets)
            counts.append(np.diff(index))
            mine = slice(at[low], at[high])
            base = np.repeat(index[:-1], np.diff(at[low:high + 1]))
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, base + firsts[mine], 1)
            np.add.at(depth, base + lasts[mine], -1)
            gone = np.cumsum(depth[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            removed.append(total[index[1:]] - total[index[:-1]])
            # A word's bytes reach to the next word or to the end of its text.
            tails = np.append(starts[1:], len(data))
            filled = np.flatnonzero(np.diff(index))
            tails[index[filled + 1] - 1] = offsets[filled + 1]
            edge = np.zeros(len(data) + 1, np.int8)
            np.add.at(edge, starts[gone], 1)
            np.add.at(edge, tails[gone], -1)
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            moved = np.concatenate([[0], np.cumsum(keep)])[offsets]
            texts.append(pa.LargeStringArray.from_buffers(len(moved) - 1, pa.py_buffer(moved.astype(np.int64)),
                                                          pa.py_buffer(data[keep])))
        if texts:
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.concat_arrays(texts).cast(pa.string()), pa.array(np.concatenate(counts), pa.int64()),
                 pa.array(np.concatenate(removed), pa.int64())], ["row", "text", "n_words", "n_removed"])


def _place(doc_id: Column, text: Column) -> Column:
    """The document's place in the order: its id, or without one a number from 2^62 up that its text decides."""
    return F.coalesce(doc_id.cast("bigint"), F.shiftrightunsigned(F.xxhash64(text), 2).bitwiseOR(F.lit(1 << 62)))


def repeated_spans(documents: DataFrame, window: int, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Spans of words (``first`` to before ``last``) that repeated windows cover, by ``doc_id`` and CRC-32 of the text.

    For documents without an id, ``doc_id`` is their place after the others.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    texts = documents.select(_place(F.col("doc_id"), text).alias("doc_id"), text.alias("text"))
    sketch = spark.sparkContext.broadcast(repeated_anchors(texts, window, sketch_bits))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = texts.mapInArrow(partial(_repeated_windows, window=window, bits=sketch_bits, buckets=buckets, sketch=sketch),
                             WINDOWS)
    return found.groupBy("bucket").applyInPandas(lambda rows: _repeated_spans(rows, window), SPANS)


def remove_repeated_passages(documents: DataFrame, window: int = 20, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Take every word out that lies in a window of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same one. Windows are judged on the given
    texts, not on what is left of them. Returns the columns ``row`` (the document's other columns), ``text`` (what is left,
    with the white space of the kept words), ``n_words`` and ``n_removed``. A null text has no words and comes back
    empty. Documents without an id come last, in an order that their texts decide. Rows repeated in id and text are treated alike and do not count
    as earlier than each other.
    """
    spans = repeated_spans(documents, window, sketch_bits).groupBy("doc_id", "crc").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))
    crc = F.crc32(F.coalesce(F.col("doc.text").cast("string"), F.lit("")).cast("binary"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"))
    joined = (rows.withColumns({"doc_id": _place(F.col("doc.doc_id"), F.col("doc.text").cast("string")), "crc": crc})
              .join(spans, ["doc_id", "crc"], "left")
              .select(F.struct(*[F.col(f"doc.`{c}`") for c in documents.columns if c != "text"],
                               F.col("doc.text").isNull().alias(free_name(documents.columns, "no_text"))).alias("row"),
                      F.col("doc.text").cast("string").alias("text"), "spans"))
    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"row {row}, text string, n_words bigint, n_removed bigint")


def without_repeats(documents: DataFrame, window: int = 20, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """The documents with their own columns, the repeated passages cut out of ``text``.

    Texts without repeats stay as they are, null ones too, and ``n_chars``, where there is one, follows the text.
    """
    cut = remove_repeated_passages(documents, window, sketch_bits)
    no_text = free_name(documents.columns, "no_text")
    own = {"text": F.when(F.col(f"row.`{no_text}`"), None).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        own["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(
            documents.schema["n_chars"].dataType)
    return cut.select(*[own.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
