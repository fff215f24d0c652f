"""Queries without reference SQL: approximate results are checked against brute force within their
stated bounds, reports by their shape and by counts recomputed directly."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewater.plans import taxi
from tidewater.sources.tables import read_table


def test_fare_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fact = taxi._fact(spark, root).select("pickup_borough", "fare_amount").collect()
    fares = defaultdict(list)
    for r in fact:
        fares[r.pickup_borough].append(r.fare_amount)
    for row in taxi.fare_quantiles_by_borough(spark, root).collect():
        values = sorted(fares[row.pickup_borough])
        n = len(values)
        assert row.trips == n
        for q, got in [(0.5, row.fare_p50), (0.9, row.fare_p90), (0.99, row.fare_p99)]:
            assert got in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_routes_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    staged = taxi.T.trips_in_range(read_table(spark, root, "yellow_trips"))
    exact = {r.m: (r.trips, r.routes) for r in staged.groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("m"))
             .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("PULocationID", "DOLocationID").alias("routes"))
             .collect()}
    got = taxi.approx_distinct_routes_by_month(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        trips, routes = exact[r.pickup_month]
        assert r.trips == trips and abs(r.distinct_routes - routes) <= 0.05 * routes


def test_preview_rows_come_from_the_input(spark, small):
    rows = taxi.trip_preview(spark, small).collect()
    source = Counter(tuple(r) for r in read_table(spark, small, "yellow_trips").collect())
    assert len(rows) == 5
    for row, n in Counter(tuple(r) for r in rows).items():
        assert source[row] >= n or any(isinstance(v, float) and math.isnan(v) for v in row)


def test_file_sizes_report(spark, small):
    r = taxi.parquet_file_sizes(spark, small).first()
    assert r.files == 4 and r.total_bytes > 0 and abs(r.mean_size_mb - r.total_bytes / 4 / 1048576) < 1e-12
