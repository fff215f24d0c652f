"""Token alignment, the page archive and whitening against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.llm import alignment, archive, queries, whitening

SCHEMA = "doc_id bigint, text string, source string, same string, row int, n_a string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts):
    """Whole texts encoded at once, and every linked pair counted in plain dictionaries."""
    a = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    b = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    # Byte-level vocabularies write printable Latin-1 as itself and all other bytes as letters from 256 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(printable)))}
    documents = []
    for text in texts:
        ours = a.encode(" " + text, add_special_tokens=False).ids if text else []
        theirs = b.encode(text) if text else []
        ours_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in ours]
        theirs_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in theirs]
        groups, i, j = [], 0, 0
        if text and b"".join(ours_bytes) == b"".join(theirs_bytes) == (" " + text).encode():
            while i < len(ours):
                x, y, begin = len(ours_bytes[i]), len(theirs_bytes[j]), (i, j)
                i, j = i + 1, j + 1
                while x != y:
                    if x < y:
                        x, i = x + len(ours_bytes[i]), i + 1
                    else:
                        y, j = y + len(theirs_bytes[j]), j + 1
                groups.append((ours[begin[0]:i], theirs[begin[1]:j]))
        documents.append(groups)
    count, best = Counter(), defaultdict(int)
    for groups in documents:
        count.update({(x, y) for xs, ys in groups for x in xs for y in ys})
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for groups in documents:
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
               sum(count[link] == best[link[0]] for link in links), sum(count[link] for link in links),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 3])
def test_alignment_matches_whole_encodings(spark, frequent):
    draw = random.Random(3)
    words = ["the", "Whereupon", "naïve", "世界", "x\n", "\n y", "\t", "", "", "don't", "12345", "<|endoftext|>", "</s>", "\U0001f600", " z",
             "unbelievably", "q　", "\x1c", "\x00", "é", "supercalifragilistic" * 3]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "  ", "a▁b", texts[0], texts[0], "word " * 20000, "é" * 5000]
    rows = spark.createDataFrame([(i, t, "a", "b", 1, "c") for i, t in enumerate(texts)], SCHEMA)
    found = alignment.align_tokenizers(rows, tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model"), frequent)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in found.collect()} == dict(enumerate(plain_alignment(texts)))


def test_alignment_of_no_documents(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert alignment.align_tokenizers(rows, tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model")).count() == 0


PAGES = "page_id bigint, url string, html string, payload string, first int, header string"


def test_archive_gives_back_every_page(spark, scratch):
    long, other = "<p>é</p>" * 30, "x" * 100
    html = {7: long, 3: long, 5: long, 1: None, 2: "", 4: "short", 6: "short", 8: other, 9: other[1:], 10: other[1:], 11: "y" * 300000, 12: other}
    given = [(i, f"http://a.org/{i}\r\nWARC-Type: fake", text, "p", 1, "h") for i, text in html.items()] + [(12, None, other, "p", 1, "h"), (None, None, long, None, None, None)]
    spark.createDataFrame(given, PAGES).write.parquet(f"{scratch}/pages.parquet")
    found = sorted(map(tuple, queries.archived_pages(spark, scratch).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)
    expected = []
    for page, _, text, *_ in given:
        data = (text or "").encode()
        first = min(i for i, t in html.items() if (t or "").encode() == data)
        revisit = len(data) >= 100 and page != first
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert found == sorted(expected, key=str)

    written = archive.write_archive(archive.page_records(spark.read.parquet(f"{scratch}/pages.parquet")), f"{scratch}/archive")
    payloads = archive.read_payloads(spark, written)
    assert payloads.count() == len({(t or "") for t in html.values()})
    for r in archive.restore_records(spark, written).collect():
        if r.page_id is not None:
            assert r.payload == (html[r.page_id] or "").encode()
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert len(block) == int(fields[b"Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
        assert fields[b"WARC-Type"].decode() == r.record_type
        assert block[:-4].endswith(r.payload) or r.record_type == "revisit"


def test_archive_notices_damage_and_takes_no_pages(spark, scratch):
    # A deliberately wrong digest.
    records = spark.createDataFrame([(b"h", b"data", "00")], "header binary, payload binary, payload_digest string")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_payloads(spark, archive.write_archive(records, f"{scratch}/a")).collect()
    spark.createDataFrame([], PAGES).write.parquet(f"{scratch}/pages.parquet")
    assert queries.archived_pages(spark, scratch).count() == 0


def test_eigenpairs_and_counts_match_a_dense_solver():
    draw = np.random.default_rng(1)
    for values in ([5, 5, 5, 3, 3, 1e-3, 0, 0], np.geomspace(1e4, 1e-2, 50), np.linspace(1, 2, 40), [1.0], np.ones(30), [4, 0, 0]):
        turn = np.linalg.qr(draw.standard_normal((len(values),) * 2))[0]
        matrix = turn * np.asarray(values, float) @ turn.T
        matrix = (matrix + matrix.T) / 2
        for bound in (0.5, 1.5, 2.5):
            assert whitening.count_above(matrix, bound) == sum(v > bound for v in np.linalg.eigvalsh(matrix))
        found, vectors = whitening.leading_eigenpairs(matrix, 16)
        expected = sorted((v for v in values if v > 0), reverse=True)[:16]
        assert found == pytest.approx(expected, rel=1e-9)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * max(values)
        assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def test_whitened_embeddings_match_a_dense_solver(spark, scratch):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((300, 20)) * np.linspace(3, 0.2, 20)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 50 + [None, [float("nan")] * 20, [None] * 20, [float("inf")] * 20]
    spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, x int, n string") \
        .write.parquet(f"{scratch}/embeddings.parquet")
    rows = queries.whitened_embeddings(spark, scratch).toPandas()
    x = {i: np.floor(64 * np.array(v, np.float64)).astype(int) + 10 ** 6 for i, v in enumerate(vectors[:350])}
    fit = np.unique(list(x.values()), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    values, parts = values[::-1][:16], parts[:, ::-1][:, :16]
    assert len(rows) == 350 * 16 and set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9
    for i, own in rows.groupby("vec_id"):
        own = own.sort_values("component")
        apart = n * x[i] - sums
        assert set(own["deviation"]) == {int((apart ** 2).sum())}
        assert np.abs(own["whitened"]) .tolist() == pytest.approx(np.abs(apart / n @ parts / np.sqrt(values)), rel=1e-6, abs=1e-9)
        assert own["explained"].tolist() == pytest.approx(values / np.trace(centred.T @ centred / n))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[]], [[1.0], [2.0], [2.0, 1.0]]])
def test_whitening_of_few_directions(spark, vectors):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = whitening.whiten(rows).collect()
    assert len(found) == (6 if len(vectors) == 3 and vectors[0] != vectors[1] else 0)
    assert all(r.identity_error < 1e-9 for r in found)


def test_large_deviations_stay_exact():
    import pyarrow as pa
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([[10 ** 6 + 5, 10 ** 6]])], ["vec_id", "x"])
    n = 10 ** 11
    found = next(whitening._whiten([batch], n, np.array([n * 10 ** 6, n * 10 ** 6]), np.eye(2)))
    assert int(found["deviation"][0].as_py()) == 25 * n * n
