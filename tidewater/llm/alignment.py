"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Both encodings of a text are cut where tokens of both end at the same byte. Within such a group every token of one
is linked with every token of the other. Most groups hold one token on each side with the same bytes: those links are
counted in one number for each entry of the first vocabulary. Only other links are shuffled as pairs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.texts import text_runs
from tidewater.llm.token_counts import PATTERN

#: Pairs in so many documents that a worker looks them up are at most this many; rarer ones are joined.
FREQUENT = 1 << 17

_SUMS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
ALIGNED = f"doc_id bigint, {_SUMS}, groups_sha256 string, same array<bigint>, same_n array<bigint>, other array<bigint>, other_n array<bigint>"
COUNTED = (f"row bigint, doc_id bigint, {_SUMS}, groups_sha256 string, n_best bigint, count_sum bigint, rare array<bigint>, "
           "rare_n array<bigint>")


class Tokens:
    """The bytes of every token of one vocabulary, their lengths, and each id as text with either separator after it."""

    def __init__(self, tokens: list[bytes], last: str):
        self.bytes, self.lengths = tokens, np.array([*map(len, tokens)])
        self.printed = np.array([f"{i}{end}" for end in (",", last) for i in range(len(tokens))], object)

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


class Aligner:
    """Aligns texts under a byte-level vocabulary (A) and a piece model that puts a blank first (B)."""

    def __init__(self, ranks_path: str, piece_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        self.a = Tokens(sorted(ranks, key=ranks.get), "|")
        self.b = Tokens([self._piece(i) for i in range(self.pieces.get_piece_size())], ";")
        first = {}
        for i in sorted(range(len(self.b.bytes)), key=self.pieces.is_byte):
            first.setdefault(self.b.bytes[i], i)
        #: For each id of A the id of B with the same bytes, or -1.
        self.same = np.array([first.get(token, -1) for token in self.a.bytes])

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both encodings of each text; none if they don't give back its bytes after a blank."""
        nothing = np.zeros(0, np.int64)
        for text, b in zip(texts, self.pieces.encode([text or "" for text in texts], num_threads=1)):
            a, b = self.encoding.encode_to_numpy(" " + text if text else "").astype(np.int64), np.array(b, np.int64)
            data = (" " + text).encode() if text else b""
            yield (a, b) if self.a.text(a) == data == self.b.text(b) else (nothing, nothing)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text its tokens, groups, links, the groups' digest, and its pairs of ids with their number of links: first
        the ids of A whose partner has the same bytes, then all other pairs."""
        encoded = list(self.encode(texts))
        rows = len(texts)
        n_a, n_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.zeros(0, np.int64), *(e[side] for e in encoded)]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        ends = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), bool)
        ends[0, a_ends], ends[1, b_ends] = True, True
        a_last, b_last = ends[1, a_ends], ends[0, b_ends]  # tokens that end a group
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        groups = int(a_last.sum())
        a_size, b_size = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        row = np.repeat(np.arange(rows), n_a)[a_last]  # of each group

        # The groups as text: each group's tokens of A, then those of B.
        a_place = np.arange(len(a)) + (np.cumsum(b_size) - b_size)[a_group]
        b_place = np.arange(len(b)) + np.cumsum(a_size)[b_group]
        printed = np.empty(len(a) + len(b), object)
        printed[a_place] = self.a.printed[a + a_last * len(self.a.bytes)]
        printed[b_place] = self.b.printed[b + b_last * len(self.b.bytes)]
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        digests = [sha256("".join(printed[i:j])[:-1].encode()).hexdigest() if i < j else "" for i, j in zip(cuts, cuts[1:])]

        single = (a_size == 1) & (b_size == 1)
        a_single, b_single = single[a_group], single[b_group]
        pair, of, n = [self._pair(a[a_single], b[b_single])], [row[single]], [np.ones(int(single.sum()), np.int64)]
        for found in zip(*self._links(a[~a_single], a_group[~a_single], b[~b_single], b_group[~b_single])):
            pair.append(found[0]), of.append(row[found[1]]), n.append(found[2])
        pairs, of, n = np.concatenate(pair), np.concatenate(of), np.concatenate(n)
        keys, at = np.unique(of << 32 | pairs, return_inverse=True)
        links = np.bincount(at, weights=n, minlength=len(keys)).astype(np.int64)
        of, pairs = keys >> 32, keys & 0xFFFFFFFF
        ids = pairs // len(self.b.bytes)
        same = self.same[ids] == pairs % len(self.b.bytes)

        def lists(values: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
            sizes = np.bincount(of[chosen], minlength=rows)
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values[chosen]))

        n_links = np.bincount(of, weights=links, minlength=rows).astype(np.int64)
        return [*map(pa.array, (n_a, n_b, np.bincount(row, minlength=rows), n_links)), pa.array(digests, pa.string()),
                lists(ids, same), lists(links, same), lists(pairs, ~same), lists(links, ~same)]

    def _pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * len(self.b.bytes) + b

    def _links(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray,
               most: int = 1 << 22) -> tuple[list, list, list]:
        """The different pairs of ids in each group, the group and the pair's number of links, some millions at a time."""
        (a_key, a_n), (b_key, b_n) = (np.unique(g << 32 | i, return_counts=True) for g, i in ((a_group, a), (b_group, b)))
        low, high = (np.searchsorted(b_key, (a_key >> 32) + more << 32) for more in (0, 1))  # partners of each id of A
        total = np.cumsum(high - low)
        cuts = [0, *(np.flatnonzero(np.diff(total // most)) + 1).tolist(), len(a_key)]
        pairs, groups, counts = [], [], []
        for i, j in zip(cuts, cuts[1:]):
            sizes = high[i:j] - low[i:j]
            mine = np.repeat(np.arange(i, j), sizes)
            theirs = np.arange(len(mine)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[mine]
            pairs.append(self._pair(a_key[mine] & 0xFFFFFFFF, b_key[theirs] & 0xFFFFFFFF))
            groups.append(a_key[mine] >> 32)
            counts.append(a_n[mine] * b_n[theirs])
        return pairs, groups, counts


@lru_cache(maxsize=1)
def aligner(ranks_path: str, piece_path: str) -> Aligner:
    """The worker's aligner, kept from task to task."""
    return Aligner(ranks_path, piece_path)


def _align(batches: Iterator[pa.RecordBatch], ranks_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    align = aligner(ranks_path, piece_path).align
    names = [field.split()[0] for field in ALIGNED.split(", ")]
    for batch in batches:
        for low, high, *_ in text_runs(batch["text"]):
            part = batch.slice(low, high - low)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *align(part["text"].to_pylist())], names)


def _same_counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        counts += np.bincount(batch["same"].flatten().to_numpy(), minlength=size)
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["a", "n"])


def _per_row(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """The sum of ``values``, one for each element of ``lists``, by list."""
    totals = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    return totals[ends] - totals[np.concatenate([[0], ends[:-1]])]


def _count(batches: Iterator[pa.RecordBatch], same: np.ndarray, same_best: np.ndarray, pairs: np.ndarray, counts: np.ndarray,
           best: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        ids, n = batch["same"].flatten().to_numpy(), batch["same_n"].flatten().to_numpy()
        others, m = batch["other"].flatten().to_numpy(), batch["other_n"].flatten().to_numpy()
        at = np.minimum(np.searchsorted(pairs, others), len(pairs) - 1)
        known = pairs[at] == others
        n_best = _per_row(n * same_best[ids], batch["same"]) + _per_row(m * (known & best[at]), batch["other"])
        count_sum = _per_row(n * same[ids], batch["same"]) + _per_row(m * known * counts[at], batch["other"])
        ends = pa.array(np.concatenate([[0], np.cumsum(_per_row((~known).astype(np.int64), batch["other"]))]), pa.int32())
        rare = [pa.ListArray.from_arrays(ends, pa.array(v[~known])) for v in (others, m)]
        kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(n_best), pa.array(count_sum), *rare],
                                         [*kept, "n_best", "count_sum", "rare", "rare_n"])


def align_tokenizers(documents: DataFrame, ranks_path: str, piece_path: str, frequent: int = FREQUENT) -> DataFrame:
    """Align the tokens of two tokenizers in every document, and rate each link by how common it is in all documents.

    ``ranks_path`` names the rank file of a byte-level tokenizer (A: one token in base 64 and its id a line), ``piece_path`` a
    piece model that puts a blank before the text (B); A gets the same blank. Returns for each row ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair of ids occurs in as many documents as any pair with the same id of A), ``count_sum``
    (documents with the pair, summed over the links) and ``groups_sha256`` of the groups as text. A text that is null,
    empty or not given back by both tokenizers has zeros and an empty digest. Repeated rows count as documents of their own.

    The driver receives one number for each entry of A's vocabulary and at most ``frequent`` pairs, those in most documents.
    Rarer ones are joined; none of these fills more than its share of a task.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    aligned = stored(texts.mapInArrow(partial(_align, ranks_path=ranks_path, piece_path=piece_path), ALIGNED)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    vocabulary = aligner(ranks_path, piece_path)
    size, width = len(vocabulary.a.bytes), len(vocabulary.b.bytes)
    vectors = aligned.select("same").mapInArrow(partial(_same_counts, size=size), "a bigint, n bigint")
    same = np.zeros(size, np.int64)
    for a, n in vectors.groupBy("a").agg(F.sum("n")).toPandas().itertuples(index=False):
        same[a] = n
    pairs = stored(aligned.select(F.explode("other").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "token-pairs")
    highest = same.copy()
    for a, n in pairs.groupBy(F.floor(F.col("pair") / width)).agg(F.max("n")).toPandas().itertuples(index=False):
        highest[a] = max(highest[a], n)
    least = -(-(pairs.agg(F.sum("n")).first()[0] or 0) // frequent)  # pairs that occur so often are at most ``frequent``
    often = pairs.where(F.col("n") >= least).orderBy("pair").toPandas()
    codes, counts = np.append(often["pair"].to_numpy(np.int64), -1), np.append(often["n"].to_numpy(np.int64), 0)
    codes, counts = np.roll(codes, 1), np.roll(counts, 1)  # never empty, still in order
    look = partial(_count, same=same, same_best=same == highest, pairs=codes, counts=counts, best=counts == highest[codes // width])
    counted = stored(aligned.mapInArrow(look, COUNTED), "counted-documents")

    links = counted.select("row", F.explode(F.arrays_zip("rare", "rare_n")).alias("link")).select("row", "link.*")
    # One row for each entry of A's vocabulary.
    tops = aligned.sparkSession.createDataFrame(pd.DataFrame({"a": np.arange(size), "highest": highest}))
    rated = pairs.where(F.col("n") < least).withColumn("a", F.floor(F.col("pair") / width)).join(F.broadcast(tops), "a")
    top_links = F.when(F.col("n") == F.col("highest"), F.col("rare_n")).otherwise(0)
    rare = (links.join(rated, F.col("rare") == F.col("pair")).groupBy("row")
            .agg(F.sum(top_links).alias("more_best"), F.sum(F.col("rare_n") * F.col("n")).alias("more_count")))
    return counted.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")
