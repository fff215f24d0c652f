"""File and web extraction: gzip CSV, tolerant CSV loads, the paged API data source and per-country fetches."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from tidewater import sinks
from tidewater.operators import generic
from tidewater.sources import pages as P
from tidewater.sources import snapshots as S
from tidewater.sources import web as W
from tidewater.sources.tables import query_tables, scan_csv_gzip


def test_scan_csv_gzip_keeps_present_columns(spark, scratch):
    path = os.path.join(scratch, "green.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write("lpep_pickup_datetime,PULocationID,tip_amount,other\n2019-10-01 00:00:00,74,,x\n")
    df = scan_csv_gzip(spark, path, ["lpep_pickup_datetime", "PULocationID", "DOLocationID", "tip_amount"])
    assert df.columns == ["lpep_pickup_datetime", "PULocationID", "tip_amount"]
    assert df.first().tip_amount == ""


def _write_csv(folder, name, bad_rows):
    # Made-up records for the test; the bad ones carry a deliberately non-numeric value.
    good = "ET,Ethiopia,2024-02-01,2024-05-31,3+,CS,people,10,9,11,2024-03-01 00:00:00"
    bad = "ET,Ethiopia,2024-02-01,2024-05-31,3+,CS,people,n/a,9,11,2024-03-01 00:00:00"
    with open(os.path.join(folder, name), "w") as f:
        f.write(S.POPULATION_LAYOUT.header + "\n" + good + "\n" + "\n".join([bad] * bad_rows) + "\n")


def test_tolerant_load_allows_exactly_the_limit(spark, scratch):
    _write_csv(scratch, "a.csv", 60)
    _write_csv(scratch, "b.csv", 40)
    ok = S.load_csv_tolerant(spark, scratch, S.POPULATION_LAYOUT, max_bad=100)
    assert ok.count() == 2 and dict(ok.dtypes)["value"] == "double"
    _write_csv(scratch, "c.csv", 1)
    with pytest.raises(S.TooManyBadRecords):
        S.load_csv_tolerant(spark, scratch, S.POPULATION_LAYOUT, max_bad=100)


def test_paged_source_reads_up_to_first_empty_page(spark, scratch):
    # Made-up API pages for the test, read through file URLs.
    pages = os.path.join(scratch, "pages")
    os.makedirs(pages)
    rec = {"vendor_name": "V", "Trip_Pickup_DateTime": "2009-06-01 00:00:00", "Fare_Amt": 2.0}
    bodies = {1: [rec, rec], 2: [rec], 3: [], 4: [rec]}
    for n, body in bodies.items():
        with open(os.path.join(pages, f"page_{n}.json"), "w") as f:
            json.dump(body, f)
    url = "file://" + pages + "/page_{page}.json"
    responses = W.extract_pages(spark, url, os.path.join(scratch, "landed"), feed="f", wave=2, pages_per_partition=1)
    assert sorted(r.page_no for r in responses.collect()) == [1, 2, 3, 4]
    assert P.feed_records(responses).count() == 3


def test_fetch_slices_records_failures(spark):
    def fake(dataset, country, start, end):
        # Made-up service answers for the test.
        if country == "XX":
            raise TimeoutError("no answer")
        return (200, " \n") if country == "BL" else (200, "a,b\n1,2\n3,4\n")

    requests = W.slice_requests(spark, ["d1", "d2"], ["ET", "BL", "XX"], dt.date(2017, 1, 1), dt.date(2024, 1, 1))
    out = W.classify_slices(W.fetch_slices(requests, fake, parallelism=2))
    counts = {r.outcome: r["count"] for r in out.groupBy("outcome").count().collect()}
    assert counts == {"fetched": 2, "blank": 2, "failed": 2}
    assert out.where("outcome = 'fetched'").first().records == 2


def test_query_tables_materialize_and_sorted_report(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("a", 2)], "k string, v int")
    out = query_tables(spark, "WITH t AS (SELECT k, sum(v) AS s FROM src GROUP BY k) SELECT * FROM t", src=df)
    stored = sinks.materialize(out, "sums", "table", os.path.join(scratch, "sums"))
    assert spark.table("sums").count() == 2
    ordered = generic.sorted_report(stored, [("s", False), ("k", True)]).collect()
    assert [r.k for r in ordered] == ["a", "b"] and ordered[0].s == 3
    assert sinks.materialize(df.where(F.col("v") > 1), "big", "view").count() == 2
