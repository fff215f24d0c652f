"""Pack tokenized documents into sequences of fixed length with little padding."""

from __future__ import annotations

import struct
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import text_runs

#: Bytes of token ids that a task holds back before it packs them.
POOL_BYTES = 48 << 20
#: Bytes of text that a task gets at least, if there are as many: its last sequence stays part-filled.
TASK_BYTES = 8 << 20
#: Bytes of text whose words are looked up together.
RUN_BYTES = 2 << 20
#: Words whose ids a worker remembers.
REMEMBERED = 400_000

SCHEMA = ("doc_id bigint, start bigint, ids binary, length bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")

#: Marks that are tokenized apart from the word that they follow.
MARKS = ".,!?;:$#%&*"
#: The letter that stands for each byte in a byte-level vocabulary: its own if it prints, else one from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}
_encoders: dict[tuple[str, int], WordEncoder] = {}


class Remembered(dict):
    """Values of a function by its argument; starts anew once it holds ``REMEMBERED`` of them."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.find(key)
        return value


class WordEncoder:
    """Token ids of whole texts, for tokenizers that drop white space and treat each word by itself.

    Texts repeat most of their words, so each different word of a run of texts is looked up once. Plain lower-case words go
    straight to the vocabulary model, all else through the tokenizer's full pipeline. Ids are little-endian unsigned
    32-bit integers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.stems = Remembered(self._stem)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; a null text has none."""
        for first, last, _, _ in text_runs(texts, RUN_BYTES):
            split = pc.ascii_split_whitespace(texts.slice(first, last - first).cast(pa.large_string()).fill_null(""))
            words = split.flatten().dictionary_encode()
            found = map(self._word, words.dictionary.to_numpy(zero_copy_only=False))
            ids = pa.array(found, pa.large_binary()).take(words.indices)
            data = (ids.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids))])[split.offsets].tolist()
            for start, end in pairwise(ends):
                yield data[start:end]

    def _word(self, word: str) -> bytes:
        if word.isascii() and "<" not in word:  # special tokens are only such in their own letter case
            word = word.lower()
        stem = word.rstrip(MARKS)
        if stem == word or not stem[-1:].isalnum():
            return self.stems[word]
        return self.stems[stem] + self.stems[word[len(stem):]]

    def _stem(self, stem: str) -> bytes:
        if stem.isalpha() and stem.islower() and unicodedata.is_normalized("NFC", stem):
            mapped = stem if stem.isascii() else stem.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = [token.id for token in self.tokenizer.model.tokenize(mapped)]
        else:
            found = self.tokenizer.encode(stem, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that finds the tightest one that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list] = [[] for _ in range(capacity + 1)]

    def add(self, window, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, size: int):
        """Remove and return (window, room) with the least room of at least ``size``; None if none is left."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Best-fit decreasing: for each size, the number of its window and its offset there."""
    open_windows, made = OpenWindows(capacity), 0
    places = [(0, 0)] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        window, room = open_windows.take(sizes[item]) or (made, capacity)
        made += room == capacity
        places[item] = (window, capacity - room)
        if room > sizes[item]:
            open_windows.add(window, room - sizes[item])
    return places


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer).encode
    end = np.array([end_id], "<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 36
    window = 4 * length
    rests, held, full, size = [], 0, [], 0

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        doc, start, ids, total, number, offset = map(list, zip(*pieces))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary()),
             pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(total, pa.int64()),
             pa.array(number, pa.int64()), pa.array(offset, pa.int64())],
            ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"])

    def packed() -> Iterator[pa.RecordBatch]:
        nonlocal sequence
        places = best_fit([len(r[2]) // 4 for r in rests], length)
        placed = [(*rest, sequence + number, offset) for rest, (number, offset) in zip(rests, places)]
        for i in range(0, len(placed), 2000):
            yield rows(placed[i:i + 2000])
        sequence += 1 + max(number for number, _ in places)

    for batch in batches:
        for doc, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
            ids += end
            total = len(ids) // 4
            whole = len(ids) // window * window
            for at in range(0, whole, window):
                full.append((doc, at // 4, ids[at:at + window], total, sequence, 0))
                sequence += 1
                size += window
                if size > 8 << 20:
                    yield rows(full)
                    full, size = [], 0
            if len(ids) > whole:
                rests.append((doc, whole // 4, ids[whole:], total))
                held += len(ids) - whole
                if held > POOL_BYTES:
                    yield from packed()
                    rests, held = [], 0
    if full:
        yield rows(full)
    if rests:
        yield from packed()


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most ``length`` tokens.

    A document's ids are those of the tokenizer file at ``tokenizer``, without special tokens, then ``end_id``; a null
    text counts as empty. Full windows are cut off first and fill a sequence each. Each task packs what remains, up
    to ``length - 1`` ids a document, by best fit in decreasing size, some ten thousand documents at a time. Small partitions are
    read together, so that padding doesn't depend on their number.

    Returns for each piece ``doc_id``, ``start`` (ids of its document before it), ``ids`` (little-endian unsigned 32-bit
    integers), ``length``, ``doc_tokens``, ``sequence_id`` and ``offset`` (ids of its sequence before it). Sequence numbers
    are unique but not gapless. Repeated rows are packed once each.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.coalesce(max(1, size // TASK_BYTES))
    return texts.mapInArrow(partial(_pack, tokenizer=tokenizer, length=length, end_id=end_id), SCHEMA)
