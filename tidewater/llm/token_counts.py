"""Tokens of each section of a document, from one encoding of the whole text."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import text_runs

#: How the text is split before its pieces are encoded; it belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = "doc_id bigint, section int, start bigint, n_chars bigint, n_tokens bigint"


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The encoding of a rank file (one token in base 64 and its rank a line), and each token's length in bytes."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def section_tokens(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> tuple:
    """Join token spans with the texts' lines: each line's text, start in bytes, and number of tokens.

    ``ids`` are the tokens of all texts in a row. A token counts for the line in which it starts.
    """
    breaks = np.flatnonzero(data == 0x0A) + 1
    breaks = breaks[~np.isin(breaks, offsets)]
    begins = np.concatenate([offsets[:-1], breaks])
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((begins, text))
    begins, text = begins[order], text[order]
    spans = lengths[ids]
    starts = np.cumsum(spans) - spans
    counts = np.bincount(np.searchsorted(begins, starts, "right") - 1, minlength=len(begins))
    return text, begins, counts


def _count(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoding, lengths = _encoding(ranks)
    for batch in batches:
        for low, high, data, offsets in text_runs(batch["text"]):
            texts = batch["text"].slice(low, high - low).to_pylist()
            ids = np.concatenate([np.zeros(0, np.int64), *(encoding.encode_to_numpy(t or "") for t in texts)])
            text, begins, counts = section_tokens(data, offsets, ids.astype(np.int64), lengths)
            chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            first = np.searchsorted(text, np.arange(high - low))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(low, high - low).take(pa.array(text)),
                 pa.array(np.arange(len(text)) - first[text], pa.int32()),
                 pa.array(chars[begins] - chars[offsets[text]], pa.int64()),
                 pa.array(np.diff(np.append(chars[begins], chars[-1])), pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "section", "start", "n_chars", "n_tokens"])


def line_tokens(documents: DataFrame, ranks: str) -> DataFrame:
    """Token counts of every line of every document, with the rank file at ``ranks``.

    Each text is encoded once, as a whole, so the lines' counts add up to the document's. A token that crosses into the
    next line counts for the line in which it starts; a line's end belongs to it. Returns ``doc_id``, ``section`` (the
    line's number from 0), ``start`` and ``n_chars`` (in characters) and ``n_tokens``. Null and empty texts have one line
    without tokens. Repeated rows are counted once each.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(partial(_count, ranks=ranks), COUNTS)
