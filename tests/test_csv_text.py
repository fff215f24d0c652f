"""CSV records against a plain character-by-character reader, and files cut into byte ranges of every length."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tidewater.sources import csv_text as C
from tidewater.sources import snapshots as S


def plain_records(text):
    """Fields of every record: a quote opens a field only at its start, and only if one closes it before a comma or line end."""
    at, records = 0, []
    while at < len(text):
        begun, fields = at, []
        while True:
            value = None
            if text[at:at + 1] == '"':
                end = at + 1
                while end < len(text) and (text[end] != '"' or text[end:end + 2] == '""'):
                    end += 2 if text[end] == '"' else 1
                after = text[end + 1:end + 3]
                if end < len(text) and (after[:1] in ("", ",", "\n") or after in ("\r\n", "\r")):
                    value, at = text[at + 1:end].replace('""', '"'), end + 1
            if value is None:
                start = at
                while at < len(text) and text[at] not in ",\n":
                    at += 1
                value = text[start:at]
                if at == len(text) or text[at] == "\n":
                    value = value.removesuffix("\r")
            elif text[at:at + 1] == "\r":
                at += 1
            fields.append(value)
            if text[at:at + 1] != ",":
                break
            at += 1
        if text[begun:at].strip("\r"):
            records.append(fields)
        at += 1
    return records


# Made-up texts with deliberately stray, doubled and unclosed quotes.
ODD = ['a,b\n1,"x, y"\n2,"two\nlines"\n', '1,5" pipe,2\n3,"open,4\n5,"Tan, Za",6\n', '"h ""q""",2\r\n\r\n"a\r\nb",3\r\n', '"\n"\n"\n',
       'a\n"never closed\nb\nc,""\n', ',,\n,"",\n"",\n', '\n\nx\n"a"b,c\n"d\n"e,f\n', '"a,"\n","\n"""\n""",z\n', "no end", '"x\n\n\ny",1\n2']


def test_records_of_a_text_match_a_plain_reader(spark):
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choice('a,"\n\n",b"\r') for _ in range(draw.randint(1, 40))).replace("\r", "\r\n") for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select(
        "n", F.transform(C.text_records(F.col("text")), C.record_fields).alias("records")).collect()
    assert {r.n: r.records for r in rows} == dict(enumerate(map(plain_records, texts)))


@pytest.fixture()
def split_every(spark):
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[1], "1m")
    yield lambda size: spark.conf.set(keys[0], str(size))
    for key, value in before.items():
        spark.conf.set(key, value)


def test_a_file_cut_anywhere_gives_the_same_records(spark, scratch, split_every):
    draw = random.Random(7)
    texts = ODD + ["".join(draw.choice('a,"\n\n",b"\r') for _ in range(25)).replace("\r", "\r\n") for _ in range(5)]
    for n, text in enumerate(texts):
        with open(os.path.join(scratch, f"{n:03}.csv"), "w", newline="") as f:
            f.write(text)
    expected = sorted((n, fields) for n, text in enumerate(texts) for fields in plain_records(text))
    for size in [1, 3, 8, 1000]:
        split_every(size)
        rows = C.file_records(spark, scratch).select(
            F.regexp_extract("path", r"(\d+)\.csv", 1).cast("int").alias("n"), C.record_fields(F.col("record")).alias("f"), "header")
        found = rows.collect()
        assert sorted((r.n, r.f) for r in found) == expected, size
        assert {r.n: r.f for r in found if r.header} == {n: plain_records(t)[0] for n, t in enumerate(texts) if plain_records(t)}


def test_a_stray_quote_costs_one_record_in_a_long_text(spark, scratch):
    # Made-up records; one has a stray quote in a field, one opens a quote that nothing closes.
    row = "ET,Ethiopia,2024-02-01,2024-05-31,3+,CS,people,10,9,11,2024-03-01 00:00:00"
    lines = [S.POPULATION_LAYOUT.header] + [row] * 60000
    lines[500], lines[900] = row.replace("people", '5" people'), row.replace("Ethiopia", '"Ethiopia').replace(",10,", ",n/a,")
    lines[1200] = row.replace("Ethiopia", '"Ethiopia,\nFederal"')
    text = "\n".join(lines)
    objects = spark.createDataFrame([("d", "p", text)], "dataset string, path string, content string")
    parsed = S.parse_records(S.csv_records(objects), S.POPULATION_LAYOUT)
    assert parsed.count() == 60000 and parsed.where("_bad").count() == 1
    with open(os.path.join(scratch, "large.csv"), "w") as f:
        f.write(text)
    assert S.load_csv_tolerant(spark, scratch, S.POPULATION_LAYOUT, max_bad=1).count() == 59999
    with pytest.raises(S.TooManyBadRecords):
        S.load_csv_tolerant(spark, scratch, S.POPULATION_LAYOUT, max_bad=0)
