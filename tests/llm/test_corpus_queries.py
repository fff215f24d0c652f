"""The corpus jobs on whole made-up tables, each against a plain Python version of what it reports."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tidewater.llm import passages, queries, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EXTRA = ["_row", "row", "_null", "no_text", "size", "key", "shard", "next", "lang"]


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id: shared passages, copies, near copies, odd ones and one of 60,000 words."""
    draw = random.Random(21)
    vocabulary = ["".join(draw.choice("abcdeéio語") for _ in range(draw.randint(1, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    passage = prose(26)
    made = [prose(draw.randint(1, 200)) for _ in range(50)]
    made += [f"{prose(8)}\n{passage}\t{prose(7)}" for _ in range(5)]
    made += [made[3]] * 3 + [made[4] + " End", None, None, "", " \r\n", "Ab", "ab", "la " * 50, prose(60_000)]
    draw.shuffle(made)
    return dict(zip(draw.sample(range(1000), len(made)), made))


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, [None, "web", "Books", "wiki", "é"][i % 5], len(t or ""), *["x"] * len(EXTRA)) for i, t in texts.items()]
    schema = "doc_id bigint, text string, source string, n_chars bigint, " + ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


def shingles(text):
    found = words(text)
    return set(zip(*[found[n:] for n in range(5)]))


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_mixed_words(spark, root, texts):
    found = by_id(queries.mixed_words(spark, root))
    assert {i: r["size"] for i, r in found.items()} == {i: len(words(t)) for i, t in texts.items()}
    sources = [*sorted({r["source"] for r in found.values()} - {None}), None]
    sizes = {s: sum(r["size"] for r in found.values() if r["source"] == s) for s in sources}
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sources)}
    left, open_sources, targets = 1.5 * sum(sizes.values()), set(sources), {}
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > 2 * sizes[s]}
        for s in full or open_sources:
            targets[s] = 2 * sizes[s] if full else share * weights[s]
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    taken = defaultdict(int)
    for r in found.values():
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sources)


def test_document_shards(spark, root, texts):
    found = by_id(queries.document_shards(spark, root))
    slots, sizes = defaultdict(list), defaultdict(int)
    for i, text in texts.items():
        raw = (text or "").encode()
        assert (found[i]["size"], found[i]["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        slots[found[i]["shard"]].append(found[i]["slot"])
        sizes[found[i]["shard"]] += len(raw) + 8
    assert set(slots) <= set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((t or "").encode()) + 8 for t in texts.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 24 + largest


def test_repeated_passages(spark, root, texts):
    seen, expected = {}, {}
    for i in sorted(texts):
        found, gone = words(texts[i]), set()
        for start in range(len(found) - 19):
            if seen.setdefault(tuple(found[start:start + 20]), (i, start)) != (i, start):
                gone.update(range(start, start + 20))
        kept = " ".join(w for n, w in enumerate(found) if n not in gone)
        expected[i] = (len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = by_id(queries.repeated_passages(spark, root))
    assert {i: (r["n_words"], r["n_removed"], r["kept_sha256"]) for i, r in found.items()} == expected
    given = spark.read.parquet(f"{root}/documents.parquet")
    left = passages.without_repeats(given)
    assert left.columns == given.columns
    assert {r["doc_id"]: len(words(r["text"])) for r in left.collect()} == {i: n - gone for i, (n, gone, _) in expected.items()}


def test_near_duplicate_groups(spark, root, texts):
    prints = {}
    for i, text in texts.items():
        found = words(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        runs = [" ".join(found[n:n + 4]) for n in range(max(len(found) - 3, 1))] if found else []
        hashes = np.array([xxhash.xxh64_intdigest(r.encode(), 42) for r in runs], np.uint64)
        prints[i] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    group = {i: i for i in texts}
    for _ in range(5):
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(queries.near_duplicate_groups(spark, root))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in texts}
    given = spark.read.parquet(f"{root}/documents.parquet")
    kept = simhash.keep_first_copies(given)
    assert kept.columns == given.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_edited_fingerprints(spark, root, texts):
    found = by_id(queries.edited_fingerprints(spark, root))
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following, row = texts[i] or "", texts[after] or "", found[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        for other, near in ((edited, row["near_edited"]), (following, row["near_next"])):
            smaller = min(len(shingles(text)), len(shingles(other)))
            if smaller > 60:
                assert near == pytest.approx(len(shingles(text) & shingles(other)) / smaller, abs=0.25)
    prints = defaultdict(set)
    for i in ids:
        prints[texts[i] or ""].add(found[i]["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())


def test_packed_pieces(spark, root, texts):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    table = queries.packed_pieces(spark, root)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in table.collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids, at = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    filled = []
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == list(np.cumsum([0, *(n for _, n in places)])[:-1])
        filled.append(sum(n for _, n in places))
    assert max(filled) <= 2048 and len(filled) == -(-sum(filled) // 2048)  # five partitions, no sequence too many


def test_document_quality(spark, root, texts):
    labels = [(i, int(len(words(t)) > 60)) for i, t in texts.items()]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.mode("overwrite").parquet(f"{root}/labels.parquet")
    first = by_id(queries.document_quality(spark, root))
    for i, r in first.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)
    # Labels that are held out don't move any score.
    swapped = [(i, 1 - q if first[i]["held_out"] else q) for i, q in labels]
    spark.createDataFrame(swapped, "doc_id bigint, quality int").write.mode("overwrite").parquet(f"{root}/labels.parquet")
    again = by_id(queries.document_quality(spark, root))
    assert {i: r["score"] for i, r in again.items()} == pytest.approx({i: r["score"] for i, r in first.items()})


def test_nearest_vectors(spark, scratch):
    draw = np.random.default_rng(3)
    vectors = {i: [float(x) for x in draw.normal(size=12).round(1)] for i in range(0, 400, 4)}
    vectors |= {401: None, 402: [1.0] * 11 + [None], 440: [float("nan")] + [1.0] * 11, 441: vectors[0], 442: vectors[0]}
    spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    cells = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) for i, v in vectors.items()
             if v and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in cells:
        if q % 20 == 0:
            best = sorted((-int(cells[q] @ cells[i]), i) for i in cells if i != q)[:20]
            expected |= {(q, n, i, -score) for n, (score, i) in enumerate(best, 1)}
    found = queries.nearest_vectors(spark, scratch).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_page_verdicts(spark, scratch):
    urls = ["https://Example.org/es/a", "http://www.example.org/en/12?x", "https://x.org/en/1", "http://shop.com/fr/?q", "a://com/de/x",
            "ftp://notcom/de/x", "https://example.org/es", "no address", None, "http://a.com#/de/", "http://EXAMPLE.org.net/es/", ""]
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow",
             ("com", "/de/"): "block"}
    spark.createDataFrame(list(enumerate(urls * 3)), "page_id bigint, url string").write.parquet(f"{scratch}/pages.parquet")
    found = {r["page_id"]: r for r in queries.page_verdicts(spark, scratch).collect()}
    assert len(found) == 3 * len(urls)
    for i, url in enumerate(urls * 3):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2], re.S).groups()
        host = host.lower()
        fits = [(len(h) + len(p), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, found[i]["verdict"])
        assert tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) == (host, path, rule, verdict)
        assert verdict in ("allow", "block")
