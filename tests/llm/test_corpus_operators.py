"""Each operator against a plain Python version on small made-up texts, odd rows included."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import (containment, mixing, packing, passages, quality, ranges, sharding, simhash, token_counts, urls,
                           vectors)
from tidewater.llm.components import with_group_value

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, `range` int, size string, row int, bits string"
BLANKS = " \t\n\x0b\x0c\r"


def split(text):
    return (text or "").encode().split()


def documents(spark, texts, sources=None):
    """Rows with ids in order and extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, (sources or ["a"])[i % len(sources or "a")], len(t or ""), 1, "x", None, "y")
                                  for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with shared passages, copies, and texts that are null, empty, blank or long."""
    draw = random.Random(5)
    vocabulary = ["wa", "re", "Été", "tolo", "mi,", "sa.", "uno", "naïve", "x" * 40, "日本", "ki"]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared = prose(30)
    made = [prose(draw.randint(1, 80)) for _ in range(30)]
    made += [prose(10) + "\n" + shared + " \t" + prose(9) for _ in range(6)]
    made += [made[3], made[3], None, "", " \n ", "one", "la " * 90, "  lead " + shared, prose(3000), None]
    draw.shuffle(made)
    return made


def test_repeated_passages_match_a_plain_scan(spark, texts):
    window = 8
    seen, expected = {}, {}
    for doc, text in enumerate(texts):
        found = split(text)
        gone = set()
        for start in range(len(found) - window + 1):
            if seen.setdefault(tuple(found[start:start + window]), (doc, start)) != (doc, start):
                gone.update(range(start, start + window))
        expected[doc] = (len(found), len(gone), [w for i, w in enumerate(found) if i not in gone])
    rows = passages.remove_repeated_passages(documents(spark, texts), window, sketch_bits=12).collect()
    assert {r["row"]["doc_id"]: (r["n_words"], r["n_removed"], split(r["text"])) for r in rows} == expected
    assert any(gone for _, gone, _ in expected.values())


@pytest.mark.parametrize("rows", [16, 10000])
def test_a_passage_in_most_documents_is_cut_from_all_but_the_first(spark, rows):
    draw = random.Random(9)
    passage = " ".join(str(draw.getrandbits(20)) for _ in range(25))
    given = {i: f"{draw.getrandbits(60)} {passage if i % 5 else ''} {draw.getrandbits(60)}" for i in range(200)}
    order = draw.sample(sorted(given), len(given)) + [1] * 20 + [7] * 20
    table = spark.createDataFrame([(i, given[i]) for i in order], "doc_id bigint, text string").coalesce(2)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    try:
        found = passages.remove_repeated_passages(table, window=20, sketch_bits=12).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert Counter(r["row"]["doc_id"] for r in found) == Counter(order)
    assert all(r["n_removed"] == (25 if r["row"]["doc_id"] % 5 and r["row"]["doc_id"] > 1 else 0) for r in found)


def test_texts_without_repeats_stay_as_they_are(spark):
    given = documents(spark, ["a  b\tc d ", None, "e f g h", "", "x a  b\tc d"])
    left = passages.without_repeats(given, window=4, sketch_bits=12)
    assert left.columns == given.columns
    assert [r["text"] for r in left.orderBy("doc_id").collect()] == ["a  b\tc d ", None, "e f g h", "", "x "]
    assert passages.without_repeats(given.limit(0), window=4, sketch_bits=12).count() == 0


def plain_fingerprint(text, shingle):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(found[i:i + shingle]) for i in range(max(len(found) - shingle + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, texts):
    draw = random.Random(2)
    more = texts + [t.replace("wa", "re", 1) for t in texts if t and len(t) > 200]
    prints = [plain_fingerprint(t, 4) for t in more]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    rows = simhash.near_duplicates(documents(spark, more)).collect()
    assert {r["doc_id"]: (r["bits"] % 2 ** 64, r["component_id"]) for r in rows} == dict(enumerate(zip(prints, group)))
    kept = simhash.keep_first_copies(documents(spark, more))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("chunk", [4096, 3])
def test_near_fingerprints_connect_all_close_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    draw = random.Random(8)
    made = {draw.getrandbits(64) for _ in range(300)}
    for start in list(made)[:60]:
        for _ in range(5):
            start ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6)))
            made.add(start)
    signed = [m - 2 ** 64 if m >> 63 else m for m in made]
    links = simhash.near_fingerprints(spark.createDataFrame([(s,) for s in signed], "bits bigint"), 4).collect()
    root = {s: s for s in signed}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert ((a ^ b) % 2 ** 64).bit_count() <= 4
        root[top(a)] = top(b)
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 4]
    assert pairs and all(top(a) == top(b) for a, b in pairs)


def test_packing_keeps_every_token_once(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = texts + ["It's DON'T! <|endoftext|> a<|endoftext|>b <|ENDOFTEXT|> x<|StartOfText|>y <|endoftext|>! A<B", "E\u0301T\u00c9 \u03a3\u039f\u03a3, 12th (x)!! \u00a0y\u2003z \x1c q",
                   "don't... 'quoted' \u2019s", "a\x85b \u0130x ##ab$$ c_d"]
    rows = packing.pack(documents(spark, odd), path, length=64).collect()
    plain = tokenizers.Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in enumerate(odd):
        expected = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        got = sorted(pieces[doc])
        assert [i for _, ids, _ in got for i in ids] == expected
        assert [s for s, _, _ in got] == list(np.cumsum([0, *(len(ids) for _, ids, _ in got)])[:-1])
        assert {n for _, _, n in got} == {len(expected)}
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == list(np.cumsum([0, *(n for _, n in places)])[:-1])
        assert sum(n for _, n in places) <= 64


def test_packing_looks_up_each_word_once_in_a_run_of_texts(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    looked_up, find = [], packing.WordEncoder._word
    monkeypatch.setattr(packing, "REMEMBERED", 2)
    monkeypatch.setattr(packing.WordEncoder, "_word", lambda self, word: looked_up.append(word) or find(self, word))
    texts = ["one two, three", None, "", "three  \u00e9t\u00e9 two,\n", "\tone two, Four"]
    ids = list(packing.WordEncoder(path).encode(pa.array(texts)))
    plain = tokenizers.Tokenizer.from_file(path)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sorted(filter(None, looked_up)) == sorted(["one", "two,", "three", "\u00e9t\u00e9", "Four"])


def test_best_fit_takes_the_tightest_window():
    draw = random.Random(1)
    sizes = [draw.randint(1, 63) for _ in range(500)]
    room, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [r for r in room if r >= sizes[item]]
        left = min(fits) if fits else 64
        if fits:
            room.remove(left)
        room.append(left - sizes[item])
        expected[item] = 64 - left
    assert dict(enumerate(offset for _, offset in packing.best_fit(sizes, 64))) == expected


def test_mix_meets_every_budget(spark, texts):
    given = documents(spark, texts * 4, ["b", "a", None, "c", "b", "b", "empty"]).withColumn(
        "text", F.when(F.col("source") == "empty", "").otherwise(F.col("text")))
    rows = mixing.taken_words(given, (5, 2, 1), share=1.5, epochs=2).collect()
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(split(texts[r["doc_id"] % len(texts)])) or r["source"] == "empty"
        assert 0 <= r["taken"] <= 2 * r["size"]
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}
    left, expected, going = 1.5 * sum(size.values()), {}, dict(weights)
    while going:
        level = left / sum(going.values())
        full = [s for s in going if level * going[s] > 2 * size[s]]
        if not full:
            expected |= {s: level * w for s, w in going.items()}
            break
        for s in full:
            expected[s] = 2 * size[s]
            left -= expected[s]
            del going[s]
    assert target == pytest.approx(expected)
    assert all(taken[s] == int(target[s] + 1e-9) for s in size)
    mixed = mixing.mix(given, (5, 2, 1), share=1.5, epochs=2)
    assert mixed.columns == given.columns
    words = Counter()
    for r in mixed.collect():
        assert r["text"] is None or (texts[r["doc_id"] % len(texts)] or "").startswith(r["text"]) or r["source"] == "empty"
        words[r["source"]] += len(split(r["text"]))
    assert +words == +taken


def test_shards_have_near_equal_bytes(spark, texts):
    given = documents(spark, texts * 20).unionByName(documents(spark, ["same row"] * 1).withColumn(
        "doc_id", F.explode(F.array_repeat(F.lit(-1).cast("bigint"), 900))))
    rows = sharding.shard_by_bytes(given, 7).collect()
    assert len(rows) == given.count()
    slots, load = defaultdict(list), Counter()
    for r in rows:
        text = "same row" if r["doc_id"] < 0 else texts[r["doc_id"] % len(texts)] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) <= 2 * max(r["size"] for r in rows)


def test_next_row_wraps_around(spark):
    draw = random.Random(3)
    ids = sorted(draw.sample(range(-10 ** 12, 10 ** 12), 500))
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string").repartition(5)
    for many in (10, 1000):
        found = ranges.with_next(rows, "doc_id", ["text"], rows_per_range=many).collect()
        assert {r["doc_id"]: int(r["next"]["text"]) for r in found} == dict(zip(ids, ids[1:] + ids[:1]))
    assert ranges.with_next(rows.limit(0), "doc_id", ["text"]).count() == 0


def test_sketches_estimate_containment(spark):
    draw = random.Random(4)
    words = [str(draw.getrandbits(30)) for _ in range(8000)]
    whole, part, other = " ".join(words), " \n".join(words[2000:4000]), " ".join(reversed(words))
    rows = spark.createDataFrame([(whole, part), (part, part), (whole, other), (None, ""), ("", "a"), ("a b", "a  b")],
                                 "one string, two string")
    rows = containment.with_sketch(containment.with_sketch(rows, "one", "s"), "two", "t")
    found = [r[0] for r in rows.select(containment.containment(F.col("s"), F.col("t"))).collect()]
    assert found == [1, 1, 0, 1, 0, 1]
    size = rows.select(F.size("s")).first()[0]
    assert abs(size / (7996 * containment.FRACTION) - 1) < 0.2


def test_short_texts_are_found_in_long_ones(spark):
    """All of them with every hash kept; with half, a text of n shingles is missed once in 2 ** n times, as it then keeps none."""
    draw = random.Random(12)
    words = [str(draw.getrandbits(30)) for _ in range(6000)]
    short = [(1 + i % 12, " ".join(words[i * 25:i * 25 + 5 + i % 12])) for i in range(240)]
    rows = spark.createDataFrame([(" ".join(words), n, s) for n, s in short], "one string, n int, two string")
    for fraction in (1, containment.FRACTION):
        both = containment.with_sketch(containment.with_sketch(rows, "one", "s", fraction=fraction), "two", "t", fraction=fraction)
        found = both.select("n", containment.containment(F.col("s"), F.col("t"))).collect()
        assert {r[1] for r in found} <= {0, 1}
        missed = Counter(r[0] for r in found if r[1] == 0)
        assert not missed if fraction == 1 else sum(missed.values()) <= 35 and all(missed[n] <= 1 for n in range(7, 13))


def test_fingerprints_are_smaller_than_their_texts(spark):
    draw = random.Random(13)
    text = " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 9))) for _ in range(2000))
    rows = containment.with_sketch(spark.createDataFrame([(text,)], "text string"), "text", "s")
    assert rows.select(F.length(containment.printed(F.col("s")))).first()[0] < len(text)


def test_one_long_address_listed_twice_costs_no_more_rules(spark):
    # 40 parts of its own would make 2 ** 40 combinations.
    long = "http://a.example.org/es/" + "/".join(f"part{'x' * n}" for n in range(40))
    made = [f"http://a.example.org/{'es' if n % 10 == 0 else 'en'}/{n}" for n in range(60)]
    asked = ["http://c.net/es/7", "http://c.net/en/7", "http://c.net/partxxx"]
    pages = spark.createDataFrame(list(enumerate([*asked, long, long, *made])), "page_id bigint, url string")
    found = urls.judge_urls(pages, (("allow", "org/"), ("block", "example.org/es/"))).where("page_id < 3")
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {0: "block", 1: "allow", 2: "block"}


def test_url_rules(spark):
    rules = (("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/"))
    hosts = [("a.example.org", p) for p in ("es", "en")] + [("b.com", "de"), ("b.com", "fr")]
    made = [f"http://{h}/{p}/{n}" for h, p in hosts for n in range(40)]
    odd = [None, "", "no scheme/es/", "x://EXAMPLE.org", "x://Ex.Org?u=/es/", "http://c.net/es/7#x", "http://c.net/en/7",
           "a://b.com/de/://c", "http://notorg/", "http://\u0130.ORG/\n/x?y"]
    pages = spark.createDataFrame(list(enumerate(odd + made)), "page_id bigint, url string")
    found = {r["page_id"]: tuple(r)[1:5] for r in urls.judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(odd))] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("example.org", "", None, "allow"),
        ("ex.org", "", None, "allow"), ("c.net", "/es/7", None, "block"), ("c.net", "/en/7", None, "allow"),
        ("b.com", "/de/://c", "com/de/", "block"), ("notorg", "/", None, "allow"), ("\u0130.org", "/\n/x", "org/", "allow")]
    assert urls.judge_urls(pages.where("page_id < 3"), rules).count() == 3
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_few_judged_urls_give_rules_too(spark):
    made = [f"http://a.example.org/{'es' if n % 10 == 0 else 'en'}/{n}" for n in range(50)]
    pages = spark.createDataFrame(list(enumerate(["http://c.net/es/7", "http://c.net/en/7", *made])), "page_id bigint, url string")
    found = urls.judge_urls(pages, (("allow", "org/"), ("block", "example.org/es/"))).where("page_id < 2")
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {0: "block", 1: "allow"}


def test_top_inner_products_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS", 70)
    monkeypatch.setattr(vectors, "QUERIES", 9)
    draw = np.random.default_rng(6)
    made = draw.normal(size=(300, 8)) / 3
    made[50:90] = made[7]
    rows = [(i, v.tolist()) for i, v in enumerate(made.astype("f4"))]
    odd = [(300, None), (320, [None] * 8), (340, [float("nan")] * 8), (301, [float("inf")] * 8)]
    given = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in rows}
    expected = {}
    for q in range(0, 300, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    found = vectors.top_inner_products(given, F.col("vec_id") % 10 == 0, k=5)
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()} == expected
    assert vectors.top_inner_products(given.where("vec_id = 0"), F.lit(True)).count() == 0
    assert vectors.top_inner_products(given.limit(0), F.lit(True)).count() == 0


def test_line_tokens_add_up(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    given = texts + ["a\n\n\nb\n", "\n", "é\n日本 ok\n\n"]
    rows = token_counts.line_tokens(documents(spark, given), path).orderBy("doc_id", "section").collect()
    encoding, _ = token_counts._encoding(path)
    for doc, text in enumerate(given):
        text = text or ""
        lines = text.splitlines(keepends=True) if not set(text) & set("\x0b\x0c\r\x1c\x85") else text.split("\n")
        expected, at = Counter(), 0
        for token in encoding.encode_ordinary(text):
            expected[text.encode()[:at].count(b"\n")] += 1
            at += len(encoding.decode_single_token_bytes(token))
        mine = [r for r in rows if r["doc_id"] == doc]
        assert [r["n_tokens"] for r in mine] == [expected[i] for i in range(max(len(lines), 1))]
        assert [text[r["start"]:r["start"] + r["n_chars"]] for r in mine] == (lines or [""])


def test_quality_tells_held_out_labels(spark, small):
    given = spark.read.parquet(os.path.join(os.path.dirname(small), "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.path.dirname(small), "sf0.01", "labels.parquet"))
    learnt = labels.where("doc_id % 3 > 0")
    scores = quality.quality_scores(given, learnt)
    assert scores.count() == given.count()
    tested = scores.join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert tested.where("predicted = quality").count() > 0.97 * tested.count()
    more = documents(spark, ["Plain words, as usual.", None, "", "BUY!! NOW!! BUY!! NOW!! BUY!! NOW!!"]).select(
        (F.col("doc_id") - 10).alias("doc_id"), "text", F.lit("en").alias("lang"), "source", "n_chars")
    kept = quality.keep_good(given.unionByName(more), learnt)
    assert kept.columns == given.columns
    assert {-10} <= {r["doc_id"] for r in kept.where("doc_id < 0").collect()} <= {-10, -9, -8}
    assert quality.quality_scores(given.limit(0), labels.limit(0)).count() == 0


def test_quality_cut_follows_from_all_labels(spark):
    draw = random.Random(14)
    # Made-up texts with more or fewer shouts; the labels overlap.
    shouts = [draw.random() for _ in range(3000)]
    texts = [" ".join("no!" if draw.random() < s else "yes" for _ in range(60)) for s in shouts]
    good = [s + draw.gauss(0, 0.2) < 0.5 for s in shouts]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id bigint, quality int")
    rows = sorted((r["score"], good[r["doc_id"]], r["predicted"])
                  for r in quality.quality_scores(given, labels, sample=60).collect())

    def worth(chosen):
        return (sum(g for g, c in zip(good_by_score, chosen) if c) / sum(good)
                + sum(not g for g, c in zip(good_by_score, chosen) if not c) / (len(good) - sum(good)))

    good_by_score = [g for _, g, _ in rows]
    best = max(worth([s >= cut for s, _, _ in rows]) for cut in {s for s, _, _ in rows})
    assert worth([p for _, _, p in rows]) == pytest.approx(best, abs=1e-3)


def test_rows_with_missing_or_repeated_ids_are_judged_by_their_texts(spark):
    draw = random.Random(13)
    prose = lambda n: " ".join(str(draw.getrandbits(40)) for _ in range(n))
    schema = "doc_id bigint, text string"

    # Made-up advertising and prose.
    good, poor = "Plain words, as usual, in sentence {}.", "BUY!! NOW!! BUY!! NOW!! {} BUY!! NOW!!"
    rows = [(i, (good if i % 2 else poor).format(i)) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    odd = [(None, good.format(50)), (None, poor.format(51)), (100, good.format(52)), (100, poor.format(53))]
    kept = quality.keep_good(spark.createDataFrame(rows + odd, schema), labels).collect()
    assert sorted(r["text"] for r in kept) == sorted(t for _, t in rows + odd if t.startswith("Plain"))

    a, b, c, d = (prose(60) for _ in range(4))
    rows = [(None, a), (None, a), (None, b), (5, b), (5, b), (7, b), (6, c), (6, d), (7, d)]
    kept = simhash.keep_first_copies(spark.createDataFrame(rows, schema)).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (5, b), (6, c), (6, d)])

    rows = [(1, f"{a} {b}"), (None, f"{b} {c}"), (None, f"{c} {d}")]
    left = passages.without_repeats(spark.createDataFrame(rows, schema), window=20, sketch_bits=12).collect()
    assert Counter(w for r in left for w in split(r["text"])) == Counter(split(" ".join([a, b, c, d])))
    assert (1, f"{a} {b}") in map(tuple, left)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["a"]).limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    mixed = {"weights": (5, 2, 1), "share": 1.5, "epochs": 2}
    assert mixing.taken_words(none, **mixed).count() == 0
    assert mixing.mix(none, **mixed).count() == 0
    assert sharding.shard_by_bytes(none, 4).count() == 0
    assert passages.without_repeats(none, window=20).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_first_copies(none).count() == 0
    assert ranges.with_next(containment.with_sketch(none, "text", "sketch"), "doc_id", ["sketch"]).count() == 0
    assert urls.judge_urls(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), [("allow", "a/")]).count() == 0
    assert token_counts.line_tokens(none, os.path.join(folder, "byte_bpe_multi_50k.tiktoken")).count() == 0
    assert packing.pack(none, os.path.join(folder, "word_bpe_49k.json")).count() == 0


def test_group_values_reach_rows_of_frequent_and_rare_keys(spark):
    keys = [7] * 3000 + list(range(100, 2600)) + [None]
    rows = spark.createDataFrame(list(zip(keys, range(len(keys)))), "k int, v int")
    found = with_group_value(rows, "k", F.max("v"), "top")
    assert sorted((r.k, r.v, r.top) for r in found.collect()) == sorted(
        (k, v, 2999 if k == 7 else v) for v, k in enumerate(keys) if k is not None)
